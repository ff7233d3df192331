"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it has a
numbered slot for every piece; pieces are ranked by length and assigned to the slot matching their rank.
"""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tailrace.functions.columns import create_literal_df
from tailrace.llm.arrays import to_binary_array, sizes_to_offsets, split_words
from tailrace.llm.blocks import WordBlocks
from tailrace.llm.configurations import Configuration, plan_sequences
from tailrace.llm.frames import shuffle_partitions
from tailrace.llm.word_table import Segmenter, tokenize
from tailrace.session import new_work_dir
from tailrace.storage.folders import materialize

_PROBE_TEXT = " Two  words,\tand\n\nit's 12 more. "


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing only
    ``end_id``. Each row is treated as a separate document, even if its id is null or duplicated.

    If the tokenizer ignores whitespace, each distinct word is tokenized once; otherwise each distinct text is.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def load_segmenter() -> Segmenter:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer = Tokenizer.from_str(tokenizer_json)
        worker_tokenizer.no_truncation()
        worker_tokenizer.no_padding()
        return lambda words: [
            encoding.ids
            for encoding in worker_tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(n_pieces)[doc_idx]
        lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
        }
        return pa.table(
            columns
            | {
                "length": lengths,
                "ids": to_binary_array(token_ids, sizes_to_offsets(lengths)),
            }
        )

    pre_tokenize = (
        split_words
        if _ignores_whitespace(tokenizer)
        else lambda texts: (texts, np.arange(len(texts) + 1))
    )
    blocks = WordBlocks.store(
        docs, pre_tokenize, new_work_dir(docs.sparkSession, "packing")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return tokenize(
        blocks, load_segmenter, tokenizer.get_vocab_size(), split_into_pieces, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the planner finds, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled without gaps. Existing columns with these two names are
    replaced; all others are kept. Ties in length are broken by a row hash, and duplicate rows get
    separate slots. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    nested = pieces.drop("sequence_id", "offset").select(
        col("length").cast("long"), struct("*").alias("row")
    )
    materialized = materialize(nested, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces do not have 1 to {capacity} tokens")
        counts[length] = count
    # The broadcast size is bounded by the capacity: each pricing step yields at most one configuration per length.
    broadcast_slots = spark.sparkContext.broadcast(
        _build_slot_runs(plan_sequences(counts))
    )

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        start_ranks, runs = broadcast_slots.value
        run_idx = np.searchsorted(start_ranks, ranks.to_numpy(), side="right") - 1
        length, per_sequence, first_sequence, first_offset = runs[run_idx].T
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - start_ranks[run_idx], per_sequence
        )
        slot_fields = [first_sequence + sequence_idx, first_offset + slot_idx * length]
        return pa.StructArray.from_arrays(slot_fields, ["sequence_id", "offset"])

    return (
        _rank_by_length(materialized, counts)
        .select("row", assign_slots("rank").alias("slot"))
        .select("row.*", "slot.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [_PROBE_TEXT, *_PROBE_TEXT.split()]
    )
    return text_ids == [token_id for word_ids in ids_per_word for token_id in word_ids]


def _build_slot_runs(plan: Counter[Configuration]) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the plan's slots, ordered by length.

    Returns each run's start rank and its (length, slots per sequence, first sequence, first offset).
    """
    runs, first_sequence = [], 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in configuration:
            runs.append(
                (
                    length,
                    per_sequence,
                    first_sequence,
                    offset,
                    n_sequences * per_sequence,
                )
            )
            offset += length * per_sequence
        first_sequence += n_sequences
    sorted_runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return sizes_to_offsets(sorted_runs[:, 4]), sorted_runs[:, :4]


def _rank_by_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Assign each piece a zero-based global rank by length. Frequent lengths are salted to avoid partition skew."""
    spark = pieces.sparkSession
    salt_counts = np.ceil(
        counts / max(counts.sum(), 1) * 4 * shuffle_partitions(spark)
    ).astype(np.int64)
    n_salts = expr(f"array({', '.join(map(str, salt_counts))})")[col("length")]
    salted = pieces.withColumn("draw", xxhash64(to_json("row"))).withColumn(
        "lane", pmod("draw", n_salts)
    )
    # Safe to collect: at most one salt bucket per length, plus four per shuffle partition.
    bucket_sizes = sorted(salted.groupBy("length", "lane").count().collect())
    start_ranks = sizes_to_offsets([size for _, _, size in bucket_sizes]).tolist()
    bucket_offsets = create_literal_df(
        spark,
        "length long, lane long, first long",
        [(*row[:2], start) for row, start in zip(bucket_sizes, start_ranks)],
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    return salted.join(broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", col("first") + row_number - 1
    )
