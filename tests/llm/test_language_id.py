"""Tests for language identification. The languages defined here are synthetic."""

import random
import zlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from tailrace.functions.columns import create_literal_df
from tailrace.llm import queries
from tailrace.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, listed, values

SYLLABLES = {
    "aa": "ka lo mi tu ne".split(),
    "bb": "sch ür ein ck ne".split(),
    "cc": "ção qui ve lo ão".split(),
}
WORDS = {
    lang: [first + second for first in syllables for second in syllables]
    for lang, syllables in SYLLABLES.items()
}


def sample_text(lang, num_words, seed=0):
    return random_text(random.Random(seed), num_words, WORDS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, sample_text(lang, 200, seed)) for lang in WORDS for seed in range(1, 10)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123")]
    return train_language_model(
        create_literal_df(spark, "lang string, text string", rows)
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    segments = {
        "aa": sample_text("aa", 600),
        "bb": sample_text("bb", 250),
        "cc": sample_text("cc", 100),
    }
    texts = [
        " ".join(segments.values()),
        f"{segments['bb']} kami",
        sample_text("cc", 3).upper(),
        sample_text("aa", 100_000),
    ]
    mixed, noisy, short, long = [
        row[1:]
        for row in sorted(listed(identify_languages(documents(spark, texts), model)))
    ]
    total_bytes = len(texts[0].encode())
    assert dict(mixed[2]) == pytest.approx(
        {
            lang: len(segment.encode()) / total_bytes
            for lang, segment in segments.items()
        },
        abs=0.03,
    )
    assert mixed[:2] == ("aa", pytest.approx(mixed[2][0][1]))
    assert (noisy, short[0], long) == (
        ("bb", 1, (("bb", 1),)),
        "cc",
        ("aa", 1, (("aa", 1),)),
    )


def test_detects_many_languages_in_one_document(spark):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    vocabularies = {
        alphabet: ["".join(word) for word in product(alphabet, repeat=3)]
        for alphabet in alphabets
    }
    training_rows = [
        (alphabet, random_text(random.Random(1), 2_000, vocabularies[alphabet]))
        for alphabet in alphabets
    ]
    model = train_language_model(
        create_literal_df(spark, "lang string, text string", training_rows)
    )
    text = " ".join(
        random_text(random.Random(2), 100, vocabularies[alphabet])
        for alphabet in alphabets[:7]
    )
    ((_, _, _, proportions),) = listed(
        identify_languages(documents(spark, [text]), model)
    )
    assert dict(proportions) == pytest.approx(
        dict.fromkeys(alphabets[:7], 1 / 7), abs=0.01
    )


def test_handles_edge_cases_and_filters_out_unidentified_documents(spark, model):
    assert sorted(model.languages) == sorted(WORDS)
    valid_rows = [
        (None, sample_text("aa", 9)),
        (50, sample_text("bb", 9)),
        (50, sample_text("bb", 9)),
    ]
    docs_df = documents(
        spark, [*enumerate([*EDGE_CASE_TEXTS, "12 + 34 😀", "日本語"]), *valid_rows]
    )
    predictions = listed(identify_languages(docs_df, model))
    assert len(predictions) == docs_df.count() and all(
        0 <= score <= 1 for _, _, score, _ in predictions
    )
    assert {
        doc_id for doc_id, lang, score, _ in predictions if (lang, score) == ("und", 0)
    } == {0, 1, 2, 3, len(EDGE_CASE_TEXTS)}
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df, "doc_id", "text"
    ) >= Counter(valid_rows)
    assert not {None, "", "12 + 34 😀", "日本語"} & set(values(filtered_df, "text"))


def test_handles_empty_training_set_and_empty_input(spark, model):
    docs_df = documents(spark, ["some words"]).withColumn("lang", lit("aa"))
    assert listed(
        identify_languages(docs_df, train_language_model(docs_df.limit(0)))
    ) == [(0, "und", 0, ())]
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs_df = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    true_labels = {
        doc_id: lang
        for doc_id, lang in listed(docs_df, "doc_id", "lang")
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_df = docs_df.withColumn(
        "lang", when(col("doc_id").isin(*true_labels), "leaked").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = dict(
        listed(
            queries.language_id(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert (
        predictions.keys() == true_labels.keys()
        and "leaked" not in predictions.values()
    )
    assert sum(
        predictions[doc_id] == lang for doc_id, lang in true_labels.items()
    ) >= 0.97 * len(true_labels)
