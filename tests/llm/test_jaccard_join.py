import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tailrace.functions.columns import create_literal_df
from tailrace.llm import jaccard_join, queries, queries_sql
from tailrace.llm.components import connected_components
from tailrace.llm.frames import scratch_space
from tailrace.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tailrace.llm.prefixes import max_missing_tokens, build_prefix_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    reference_connected_components,
)
from tests.support import to_multiset, listed, connect_duckdb


def brute_force_jaccard_clusters(rows, width, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles], 2
    )
    roots = reference_connected_components(
        shingle_sets,
        [(a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)],
    )
    return Counter(
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(1, 2), Fraction(1, 10), Fraction(1)]
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(8)
    for _ in range(400):
        size = int(rng.integers(1, 150))
        tokens = np.unique(rng.integers(0, 2**64, size, np.uint64))
        magnitudes = rng.choice(rng.choice([1, 2, 4, 7, 11, 15], 3), size)
        # Worst case: the symmetric difference consists mostly of the rarest tokens.
        removal_order = np.argsort(
            magnitudes + rng.choice([0, 9]) * rng.random(size), kind="stable"
        )
        removals = np.split(
            removal_order[: max_missing_tokens(size, threshold)],
            [rng.integers(max_missing_tokens(size, threshold) + 1)],
        )
        left, right = (
            build_prefix_signatures(
                np.delete(tokens, indices), np.delete(magnitudes, indices), threshold
            )
            for indices in removals
        )
        assert max(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        ) >= size - max_missing_tokens(size, threshold)


def test_frequent_tokens_are_combined_into_a_linear_number_of_signatures():
    tokens = np.unique(np.random.default_rng(9).integers(0, 2**64, 20_000, np.uint64))
    rare, frequent = (
        build_prefix_signatures(
            tokens, np.full(len(tokens), magnitude), Fraction(17, 20)
        )
        for magnitude in (1, 20)
    )
    assert set(rare) == set(tokens[:3001].tolist())
    assert not set(frequent) & set(tokens.tolist()) and len(frequent) < 2 * len(tokens)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    ("width", "threshold"), [(4, Fraction(17, 20)), (1, Fraction(7, 10))]
)
def test_matches_brute_force_for_dense_clusters_chains_and_short_texts(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_FIRST_PARTNERS", 2)
    rng = random.Random(10)
    original = random_text(rng, 120)
    chain = [random_text(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)]
        + chain
        + [chain[0].upper()] * 30
    )
    texts += [
        random_text(rng, rng.randint(1, 25), vocab_size)
        for vocab_size in (2, 22)
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
        long_text := random_text(rng, 20_000),
        apply_random_edits(rng, long_text, 200),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), width, float(threshold), tile_side=16
    )
    assert to_multiset(clusters_df) == brute_force_jaccard_clusters(
        rows, width, threshold
    )


def test_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [(5, " ".join(words)), (6, " ".join(words[:17])), (7, " ".join(words[4:]))]
    rows += [
        (None, rows[0][1]),
        (8, "twin"),
        (8, "twin"),
        (9, "Twin"),
        (10, ""),
        (11, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, 1, 0.85)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] not in (6, 9)
    )
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(corpus_dir).sql(queries_sql.JACCARD_JOIN).to_arrow_table()
    assert to_multiset(queries.jaccard_join(spark, str(corpus_dir))) == to_multiset(
        expected
    )


def test_finds_connected_components_spanning_partitions(spark):
    nodes = random.Random(11).sample(range(-100, 200), 140)
    edges = [*pairwise(nodes[:50]), *((nodes[50], node) for node in nodes[50:])]
    with scratch_space(spark, "components") as scratch:
        actual = listed(
            connected_components(
                create_literal_df(spark, "a long, b long", edges).repartition(5),
                scratch,
                30,
            )
        )
    assert sorted(actual) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )
