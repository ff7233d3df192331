"""Quality scoring tests. The high- and low-quality documents below are synthetic."""

import random

from pyspark.sql.functions import lit

from tailrace.functions.columns import create_literal_df
from tailrace.llm import queries
from tailrace.llm.frames import scratch_space
from tailrace.llm.quality import co_train, score_quality
from tailrace.llm.quality_views import extract_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import listed, values

LABEL_SCHEMA = "doc_id long, quality int"
WORDS = "the river of a town runs past old mills and quiet fields in spring".split()


def test_held_out_scores_have_high_accuracy_and_low_brier_score(
    spark, corpus_dir, corpus
):
    scores_df = queries.quality_scores(spark, str(corpus_dir))
    assert scores_df.count() == len(corpus)
    eval_df = scores_df.filter("held_out").join(
        spark.read.parquet(str(corpus_dir / "labels.parquet")), "doc_id"
    )
    metric_exprs = (
        "avg(int(keep = (quality = 1)))",
        "avg(pow(score - quality, 2))",
        "avg(quality)",
    )
    ((accuracy, brier_score, base_rate),) = listed(eval_df, *metric_exprs)
    assert accuracy >= 0.95 > base_rate and brier_score < 0.04


def test_content_view_learns_unlabelled_spam_from_metadata_view(spark):
    rng = random.Random(15)
    rows = [(n, random_text(rng, 60, WORDS), "library") for n in range(0, 900, 2)]
    rows += [
        (n, random_text(rng, 60, ["$$$", "###", "%%%"]), "farm")
        for n in range(1, 200, 2)
    ]
    rows += [
        (n, random_text(rng, 60, [*WORDS[:4], "buy", "cheap", "pills"]), "farm")
        for n in range(201, 900, 2)
    ]
    docs_df = create_literal_df(spark, "doc_id long, text string, source string", rows)
    labels_df = create_literal_df(
        spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(200)]
    )

    def compute_mean_spam_score(num_rounds):
        scores_df = score_quality(
            docs_df, labels_df, ["source"], num_rounds, confidence=0.9
        )
        return values(
            scores_df.filter("held_out AND doc_id > 200 AND doc_id % 2 = 1"),
            "avg(content_score)",
        )[0]

    assert compute_mean_spam_score(2) < 0.2 < 0.5 < compute_mean_spam_score(0)
    with scratch_space(spark, "quality") as scratch:
        model = co_train(
            extract_features(docs_df, ["source"]),
            labels_df,
            scratch,
            1,
            0.6,
            max_labelled=50,
            max_borrowed=20,
        )
    assert all(0 < count <= 20 for count in model.borrowed.values())


def test_scoring_handles_edge_case_rows_and_invalid_labels(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(16), 100_000)]
    docs_df = documents(spark, [*enumerate(texts), (None, "x"), (4, "x")])
    docs_df = docs_df.withColumns(
        {name: lit(None).cast("string") for name in ("source", "lang")}
    )
    invalid_labels = [(0, 0), (0, 1), (1, None), (None, 0), (999, 0)]

    scores = listed(
        score_quality(
            docs_df,
            create_literal_df(
                spark,
                LABEL_SCHEMA,
                [*invalid_labels, *[(n, 1) for n in (4, 4, 5, 7, 9)]],
            ),
        )
    )
    assert len(scores) == len(texts) + 2 and all(
        0.5 < row[4] <= 1 and row[5] for row in scores
    )
    assert set(
        listed(
            score_quality(
                docs_df, create_literal_df(spark, LABEL_SCHEMA, invalid_labels)
            ),
            "score",
            "keep",
        )
    ) == {(0.5, True)}
    assert score_quality(
        docs_df.limit(0), create_literal_df(spark, LABEL_SCHEMA, [])
    ).isEmpty()
