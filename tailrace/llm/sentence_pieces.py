"""SentencePiece encoding, using a lookup table of distinct words, and decoding.

Models represent whitespace with the marker ``▁``. If no piece contains the marker after another
character, no piece can cross a word boundary. A text's token ids are then the concatenation of its
words' ids, so each distinct word only needs to be segmented once.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tailrace.llm.arrays import to_binary_array, flatten_binary
from tailrace.llm.blocks import WordBlocks
from tailrace.llm.word_table import Segmenter, tokenize
from tailrace.session import new_work_dir

SPACE_MARKER = "▁"
_DUMMY_PREFIX_WORD = "a"


def encode(
    docs: DataFrame, model_path: str, add_begin: bool = True, add_end: bool = True
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, exactly as the sentencepiece library encodes each full text without sampling.

    Each input row produces one output row, even with a null or duplicate id. Null or empty text
    yields only the BOS and EOS ids. The model file is read on the driver and sent to the executors;
    models whose pieces can cross word boundaries are rejected. The result is backed by a table that
    remains in the shared directory.
    """
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    if any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", processor.id_to_piece(piece_id))
        for piece_id in range(len(processor))
    ):
        raise ValueError(f"{model_path} has pieces that cross white space")
    bos_ids = [processor.bos_id()] if add_begin and processor.bos_id() >= 0 else []
    eos_ids = [processor.eos_id()] if add_end and processor.eos_id() >= 0 else []

    def add_special_tokens(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]])[
            :, [bool(bos_ids), bool(eos_ids)]
        ]
        ids = np.insert(
            ids, insert_positions.ravel(), (bos_ids + eos_ids) * len(doc_ids)
        ).astype(np.int32)
        offsets = offsets + np.arange(len(offsets)) * len(bos_ids + eos_ids)
        return pa.table(
            {"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(offsets, ids)}
        )

    work_dir = new_work_dir(docs.sparkSession, "sentence-pieces")
    blocks = WordBlocks.store(
        docs, lambda texts: _pretokenize(texts, model_proto), work_dir
    )
    return tokenize(
        blocks,
        lambda: _build_segmenter(model_proto),
        len(processor),
        add_special_tokens,
        "doc_id long, ids array<int>",
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text with the sentencepiece library. A null array decodes to null."""
    model_proto = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_batch(rows: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=model_proto)
        texts = [
            processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
            for row in rows
        ]
        return pa.array(texts, pa.string())

    return decode_batch(ids)


def _build_segmenter(model_proto: bytes) -> Segmenter:
    """Build a segmenter that encodes space-prefixed words as mid-text by prepending a dummy word and dropping its ids."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    prefix_length = len(processor.encode(_DUMMY_PREFIX_WORD))

    def segment(words: list[str]) -> list[list[int]]:
        encoded = processor.encode(
            [_DUMMY_PREFIX_WORD + word if word[0] == " " else word for word in words],
            num_threads=1,
        )
        return [
            ids[prefix_length:] if word[0] == " " else ids
            for word, ids in zip(words, encoded)
        ]

    return segment


def _pretokenize(texts: pa.Array, model_proto: bytes) -> tuple[pa.Array, np.ndarray]:
    """Apply the model's normalization and split before each run of whitespace markers, keeping them as spaces."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    normalized = [
        processor.normalize(text.as_py()).replace(SPACE_MARKER, " ").encode()
        for text in texts
    ]
    data, offsets = flatten_binary(pa.array(normalized, pa.large_binary()))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
