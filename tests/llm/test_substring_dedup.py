import random
import re
from collections import Counter

import numpy as np
import pytest

from tailrace.llm import queries, queries_sql, recompression
from tailrace.llm.recompression import find_anchors
from tailrace.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, connect_duckdb


def brute_force_substring_dedup(rows, window):
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0d]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return results


@pytest.mark.parametrize(
    ("vocabulary", "window"),
    [(1, 20), (2, 12), (2, 20), (3, 8), (5, 1), (40, 20), (9_000, 50)],
)
def test_identical_windows_have_equal_anchors_regardless_of_context(
    monkeypatch, vocabulary, window
):
    monkeypatch.setattr(recompression, "_STRETCH", 501)
    rng = np.random.default_rng(12)
    word_hashes = rng.integers(0, 2**64, vocabulary, np.uint64)
    passages = [
        rng.choice(word_hashes, window).repeat(rng.choice([1, 1, 1, 3], window))[
            :window
        ]
        for _ in range(100)
    ]
    samples = zip(rng.integers(100, size=1_500), rng.integers(6, size=1_500))
    words = np.concatenate(
        [
            np.append(passages[index], rng.choice(word_hashes, pad_len))
            for index, pad_len in samples
        ]
    )
    anchors, anchor_indices = find_anchors(words, window)
    first_occurrences = {}
    for start, anchor_index in enumerate(anchor_indices):
        first = first_occurrences.setdefault(
            words[start : start + window].tobytes(), start
        )
        assert anchors[anchor_indices[first]] == anchors[anchor_index] and (
            first == start or anchor_indices[first] != anchor_index
        )


def test_anchors_are_sparse_and_rarely_collide():
    rng = np.random.default_rng(13)
    anchors, _ = find_anchors(
        rng.choice(rng.integers(0, 2**64, 300, np.uint64), 100_000), 20
    )
    assert len(anchors) < 100_000 / 4 and len(np.unique(anchors)) > 0.97 * len(anchors)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("window", [3, 20])
def test_dedup_matches_brute_force_across_repeat_lengths_and_periods(spark, window):
    rng = random.Random(14)
    passages = [random_text(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        f"{random_text(rng, n)} {passage}\n{random_text(rng, 3 - n)}"
        for passage in passages
        for n in range(4)
    ]
    texts += [f"{random_text(rng, period)} " * 25 for period in range(1, 8)] + [
        random_text(rng, 900, 2) for _ in range(5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        passages[3].upper(),
        f"{(long_text := random_text(rng, 40_000))}\t{long_text[:999]}",
        *[passages[3]] * 40,
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, rows), window)
    ) == brute_force_substring_dedup(rows, window)


def test_dedup_handles_null_ids_duplicate_rows_and_document_boundaries(spark):
    docs_df = documents(
        spark,
        [(None, "a b c"), (7, "a b"), (7, "a b"), (1, "x"), (2, "y"), (3, "x y")],
        partitions=1,
    )
    expected = [
        (None, 3, 2, "c"),
        (7, 2, 0, "a b"),
        (7, 2, 0, "a b"),
        (1, 1, 0, "x"),
        (2, 1, 0, "y"),
        (3, 2, 0, "x y"),
    ]
    assert to_multiset(remove_duplicate_substrings(docs_df, 2)) == Counter(expected)
    assert remove_duplicate_substrings(docs_df.limit(0)).isEmpty()
    assert to_multiset(
        remove_duplicate_substrings(documents(spark, [None]))
    ) == Counter([(0, 0, 0, "")])


def test_dedup_query_matches_reference_sql(spark, corpus_dir):
    expected = (
        connect_duckdb(corpus_dir).sql(queries_sql.SUBSTRING_DEDUP).to_arrow_table()
    )
    assert to_multiset(queries.substring_dedup(spark, str(corpus_dir))) == to_multiset(
        expected
    )
