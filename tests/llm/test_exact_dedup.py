import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tailrace.llm import exact_dedup, frames, queries, queries_sql
from tailrace.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, listed, connect_duckdb


def brute_force_exact_dedup(rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return Counter(
        (n, select_keep_id(ids), len(ids), n == select_keep_id(ids), digest)
        for digest, ids in groups.items()
        for n in ids
    )


@pytest.mark.parametrize(
    ("keep", "fan_in", "partitions"),
    [("smallest", 2, 11), ("largest", 3, 10), ("largest", 8, 1)],
)
def test_matches_brute_force_for_any_merge_tree(
    spark, monkeypatch, keep, fan_in, partitions
):
    monkeypatch.setattr(exact_dedup, "RECORDS_PER_MERGE", 200)
    rng = random.Random(17)
    texts = [*EDGE_CASE_TEXTS * 2, "X", "x ", *["long " * 200_000] * 2, *["hot"] * 700]
    texts += [str(rng.randrange(900)) for _ in range(1_400)]
    rows = list(
        zip(
            [2**63 - 1, -(2**63), *rng.sample(range(-5_000, 5_000), len(texts) - 2)],
            texts,
        )
    )
    result_df = find_exact_duplicates(documents(spark, rows, partitions), keep, fan_in)
    assert to_multiset(result_df) == brute_force_exact_dedup(
        rows, min if keep == "smallest" else max
    )


@pytest.mark.parametrize("sieve_words", [1, frames.SIEVE_WORDS])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", sieve_words)
    candidates_df, unmatched_df = frames.split_by_possible_match(
        spark.range(3_000), col("id").cast("int"), spark.range(0, 3_000, 3)
    )
    assert (
        unmatched_df.filter("id % 3 = 0").isEmpty()
        and candidates_df.count() + unmatched_df.count() == 3_000
    )
    assert (unmatched_df.count() > 1_990) == (sieve_words > 1)


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (0, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (0, "c"),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows)
    expected = Counter([(1, "a"), (None, "b"), (0, "c"), (3, "")])
    deduped_df = drop_exact_duplicates(docs_df, "largest")
    assert (
        deduped_df.columns == docs_df.columns
        and to_multiset(deduped_df, "doc_id", "text") == expected
    )
    result_counts = to_multiset(
        find_exact_duplicates(docs_df, "largest"), "keep_id", "group_size", "kept"
    )
    assert (
        result_counts[1, 4, True]
        == result_counts[None, 2, True]
        == result_counts[None, 2, False]
        == 1
    )
    assert result_counts[1, 4, False] == 3
    assert drop_exact_duplicates(docs_df.limit(0)).isEmpty()


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    docs_df = documents(spark, ["a", "b", "a", "cc"])
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00" * 32))
    assert sorted(listed(find_exact_duplicates(docs_df), "doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    ]
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(docs_df)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(corpus_dir).sql(queries_sql.EXACT_DEDUP).to_arrow_table()
    assert to_multiset(queries.exact_dedup(spark, str(corpus_dir))) == to_multiset(
        expected
    )
