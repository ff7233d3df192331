import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailrace.llm import queries
from tailrace.llm.configurations import fill_by_best_fit, plan_sequences
from tailrace.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import to_multiset, listed


def reference_token_chunks(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        listed(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return len(sequences)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=30))
def test_packing_plan_has_exactly_one_slot_per_chunk(counts):
    slots = Counter()
    for pattern, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(
            length * num_chunks for length, num_chunks in pattern
        ) <= len(counts)
        slots.update(
            {length: num_chunks * num_sequences for length, num_chunks in pattern}
        )
    assert slots == Counter(dict(enumerate(counts, 1)))


def test_linear_program_approaches_lower_bound_and_outperforms_best_fit():
    counts = np.bincount(
        np.random.default_rng(0).integers(50, 140, 100_000), minlength=257
    )
    lower_bound = counts @ np.arange(257) / 256
    assert (
        plan_sequences(counts).total()
        < 1.01 * lower_bound
        < fill_by_best_fit(Counter(), counts.tolist()).total() / 1.03
    )


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunking_packing_and_assembly_preserve_tokens_for_edge_cases(
    spark, tokenizer_dir, name
):
    rng = random.Random(3)
    tokenizer_path = tokenizer_dir / name
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (30, 31, 32, 63)),
        random_text(rng, 5_000),
        *["the same"] * 60,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "x")]
    expected = list(reference_token_chunks(tokenizer_path, rows, 32))
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), str(tokenizer_path), 32, end_id=0),
        32,
    )
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == Counter(expected)
    sequences = listed(assemble_sequences(packed_df))
    assert validate_and_count_sequences(packed_df, 32) == len(sequences)
    unpacked = Counter(
        (doc_id, token_bytes[4 * (end - length) : 4 * end])
        for _, token_bytes, doc_ids, lengths in sequences
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths))
    )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_packing_query_matches_reference_chunks_with_near_optimal_sequence_count(
    spark, corpus_dir, corpus, tokenizer_dir
):
    expected = list(
        reference_token_chunks(
            tokenizer_dir / "word_bpe_49k.json", corpus.items(), 2048
        )
    )
    report_df = queries.sequence_packing(spark, str(corpus_dir))
    assert to_multiset(report_df.drop("sequence_id", "offset")) == Counter(
        (*row, zlib.crc32(ids)) for *row, ids in expected
    )
    assert (
        validate_and_count_sequences(report_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    )


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = spark.range(6).selectExpr(
        "3 AS length", "id AS rank", "'x' AS row", "'old' AS offset"
    )
    packed_df = pack_pieces(chunks_df, 7)
    assert packed_df.columns == ["length", "rank", "row", "sequence_id", "offset"]
    assert (
        validate_and_count_sequences(packed_df, 7) == 3
        and pack_pieces(chunks_df.limit(0), 7).isEmpty()
    )
    for length in ("0", "8", "NULL"):
        with pytest.raises(ValueError, match="1 to 7 tokens"):
            pack_pieces(chunks_df.selectExpr(f"int({length}) AS length"), 7)
