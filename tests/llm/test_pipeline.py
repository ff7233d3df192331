"""Corpus pipeline tests. The texts and the password below are synthetic."""

import random
import string
from collections import Counter

from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tailrace.llm.frames import is_held_out
from tailrace.storage.folders import write_and_reload
from tests.llm.support import documents, random_text
from tests.support import to_multiset, listed, values

WORDS = [
    consonant + vowel + suffix
    for consonant in "bdklmn"
    for vowel in "aeiou"
    for suffix in ("n", "ra", "st")
]


def run_stages(spark, docs_df, output_dir):
    """Run the pipeline stages in order and return their outputs keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = write_and_reload(
            stage(spark, docs_df, str(output_dir)), str(output_dir / name)
        )
    return results


def with_metadata_columns(docs_df):
    lang = when(col("doc_id") != 9, "aa")
    return docs_df.withColumns(
        {
            "lang": lang,
            "source": lit(None).cast("string"),
            "n_chars": lit(None).cast("long"),
        }
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    exact_dup, near_dup, leak_text, dup_id_text, null_id_text = (
        random_text(rng, 200, WORDS) for _ in range(5)
    )
    rows = [
        (0, None),
        (1, "12 34"),
        (2, exact_dup),
        (3, exact_dup),
        (4, near_dup),
        (5, f"{near_dup} ban"),
        (6, ""),
    ]
    rows += [
        (7, f"{leak_text} password=hunter2hunter2"),
        (8, dup_id_text),
        (8, dup_id_text),
        (9, random_text(rng, 30_000, WORDS)),
    ]
    docs_df = with_metadata_columns(documents(spark, [*rows, (None, null_id_text)]))
    *cleaned_dfs, packed_df = run_stages(spark, docs_df, tmp_path).values()

    assert all(df.columns == docs_df.columns for df in cleaned_dfs)
    expected_ids = [
        [2, 3, 4, 5, 7, 8, 8, 9],
        [3, 4, 5, 7, 8, 9],
        [3, 4, 7, 8, 9],
        [3, 4, 7, 8, 9],
    ]
    assert [Counter(values(df, "doc_id")) for df in cleaned_dfs] == [
        Counter([*ids, None]) for ids in expected_ids
    ]
    assert listed(cleaned_dfs[-1].filter("doc_id = 7"), "text", "n_chars") == [
        (f"{leak_text} [SECRET]", len(leak_text) + 9)
    ]
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        cleaned_dfs[-1], "doc_id"
    )


def test_language_filter_drops_unknown_languages_but_tolerates_some_foreign_words(
    spark, tmp_path
):
    rng = random.Random(19)

    def generate_gibberish(alphabet, num_words):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))

    alphabets = (
        string.ascii_lowercase,
        "абвгдежзиклмнопрстуфхцчшэюя",
        "日本語中文字山川田人口木火水金土",
    )
    clean = [
        f"{random_text(rng, 200, WORDS)} {generate_gibberish(alphabet, 10)}"
        for alphabet in alphabets
    ]
    foreign = [
        f"{generate_gibberish(alphabet, 200)} ban {suffix}"
        for alphabet in alphabets
        for suffix in ("", "1234 " * 2_000)
    ]
    rows = [
        (0, f"{random_text(rng, 5_000, WORDS)} {'1234 ' * 100}"),
        *((None, text) for text in clean + foreign),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, with_metadata_columns(documents(spark, rows)), str(tmp_path)
    )
    assert sorted(values(filtered_df.filter("doc_id is null"), "text")) == sorted(clean)


def test_language_filter_trains_on_all_labelled_rows(spark, tmp_path):
    rng = random.Random(20)
    docs_df = with_metadata_columns(
        documents(spark, [random_text(rng, 50, WORDS) for _ in range(20)])
    ).filter(is_held_out())
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path)).count()
        == docs_df.count()
        > 0
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_stages(
            spark, with_metadata_columns(documents(spark, [])), tmp_path
        ).values()
    )


def test_pipeline_packs_most_documents_without_duplicates(spark, corpus_dir, corpus):
    packed_ids = values(
        corpus_pipeline.run(spark, str(corpus_dir)).filter("piece = 0"), "doc_id"
    )
    assert (
        len({corpus[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(corpus)
    )
