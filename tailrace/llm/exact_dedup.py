"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts the digests of its texts into runs. At every level of the tree, the runs
of ``fan_in`` adjacent nodes are merged, and duplicates collapse to one record with the preferred
id and a count. A plain tree would end with all digests in one task, so each level also splits the
digest range ``fan_in`` ways: every range has its own binomial tree, and a merge stays about as
large as one partition's digests. Even a heavily skewed duplicate group takes only one record per
run from the start, and its key is salted when the result is joined back to its rows.

To guard against digest collisions, records merge only if the text length and a second, independent
hash also match.
"""

import math
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tailrace.llm.arrays import to_binary_array, flatten_binary, sizes_to_offsets
from tailrace.llm.frames import filter_by_keys, scratch_space, split_by_possible_match
from tailrace.operators.lookups import lookup
from tailrace.operators.scaling import first_per_key
from tailrace.storage.folders import materialize

RECORDS_PER_MERGE = 500_000
_DIGEST_BYTES, _KEY_BYTES = 32, 48
_RECORD = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("rank", "<i8"), ("row", "<i8"), ("size", "<i8")]
)
_NO_ID = np.iinfo(np.int64).max
_RUNS = "node long, part long, run binary"

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates when their bytes are equal; null is treated as empty. Exactly one row per
    group is kept: the one with the smallest or largest id, even if that id is repeated. Null ids rank last.

    With ``compare_texts``, a final check compares the texts in each group byte for byte and raises
    on a mismatch. It costs a second scan and a shuffle of those texts, and can be disabled.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "keep is 'smallest' or 'largest', and a merge takes at least two runs"
        )
    # The tree merge keeps the smallest rank. Bitwise NOT reverses the id order and is its own inverse.
    apply_order = bitwise_not if keep == "largest" else col
    df = docs.select(col("doc_id").cast("long"), _text().alias("text")).withColumn(
        "key", _key()
    )
    with scratch_space(docs.sparkSession, "exact-dedup") as staging:
        origin_cols = {
            "node": spark_partition_id().cast("long"),
            "row": monotonically_increasing_id(),
        }
        keyed = staging.keep(df.drop("text").withColumns(origin_cols))
        rank = coalesce(apply_order("doc_id"), lit(_NO_ID))
        groups = staging.keep(
            _tree_merge_duplicates(keyed.withColumn("rank", rank), fan_in)
        )
        if compare_texts:
            candidates, _ = split_by_possible_match(df, col("key"), groups)
            duplicates = lookup(
                candidates, groups, ["key"], [], "inner", probe=keyed, unique=True
            )
            if duplicates.select("text").distinct().count() != groups.count():
                raise RuntimeError(
                    "different texts have the same digests, or the input changed while it was read"
                )
        is_kept = coalesce(col("row") == col("kept_row"), lit(True))
        keep_id = when(is_kept, col("doc_id")).when(
            (col("rank") != _NO_ID) | isnotnull("doc_id"), apply_order("rank")
        )
        result = lookup(keyed, groups, ["key"], unique=True).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            is_kept.alias("kept"),
            lower(F.hex(substring("key", 1, _DIGEST_BYTES))).alias("text_sha256"),
        )
        return materialize(result, "copies")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    dropped = find_exact_duplicates(docs, keep, fan_in, compare_texts).filter(
        ~col("kept")
    )
    join_keys = [col("doc_id"), sha2(_text(), 256)]

    def filter_docs(duplicates: DataFrame, how: str) -> DataFrame:
        keys_df = materialize(
            duplicates.select("doc_id", "text_sha256").distinct(), "copies"
        )
        return filter_by_keys(docs, join_keys, keys_df, how)

    # The anti join also removes a kept row whose id and text are repeated, so add back the first such row by content.
    same_id_duplicates = filter_docs(
        dropped.filter(col("doc_id").eqNullSafe(col("keep_id"))), "left_semi"
    )
    nested = same_id_duplicates.select(
        join_keys[1].alias("digest"), struct("*").alias("doc")
    )
    return filter_docs(dropped, "left_anti").union(
        first_per_key(nested, ["digest"], [lit(0)]).select("doc.*")
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _key() -> Column:
    checks = [
        lpad(F.hex(value), 16, "0")
        for value in (octet_length("text").cast("long"), xxhash64("text"))
    ]
    return unhex(concat(sha2("text", 256), *checks))


def _tree_merge_duplicates(keyed: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``key``, minimum ``rank``, ``kept_row`` and ``size`` of each group of two or more rows."""
    last_node, max_rows = (
        keyed.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    n_nodes = (last_node or 0) + 1
    parts = math.ceil((max_rows or 1) / RECORDS_PER_MERGE) * fan_in
    runs = keyed.select("node", "key", "rank", "row").mapInArrow(
        _make_run_builder(fan_in, parts), _RUNS
    )
    while (n_nodes := math.ceil(n_nodes / fan_in)) > 1:
        parts *= fan_in
        runs = _merge_level(runs, fan_in, parts)
    return runs.groupBy("node", "part").applyInArrow(
        _extract_duplicate_groups, "key binary, rank long, kept_row long, size long"
    )


def _make_run_builder(fan_in: int, parts: int) -> Callable:
    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = flatten_binary(batch["key"])[0].view(_RECORD["key"])
            nodes = batch["node"].to_numpy()
            columns = [
                keys,
                batch["rank"].to_numpy(),
                batch["row"].to_numpy(),
                np.ones(len(batch)),
            ]
            records = np.asarray(np.rec.fromarrays(columns, _RECORD))
            for node in np.unique(nodes).tolist():
                yield from _partition_run(
                    _merge_runs(records[nodes == node]), node // fan_in, parts
                ).to_batches()

    return build_sorted_runs


def _merge_level(runs: DataFrame, fan_in: int, parts: int) -> DataFrame:
    def merge(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_decode_records(received)),
            received["node"][0].as_py() // fan_in,
            parts,
        )

    return runs.groupBy("node", "part").applyInArrow(merge, _RUNS)


def _decode_records(received: pa.Table) -> np.ndarray:
    return flatten_binary(received["run"])[0].view(_RECORD)


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one, keeping the minimum-rank record and the total size for each key."""
    # NumPy's stable sort for byte strings is a merge sort that takes advantage of presorted runs.
    records = runs[np.argsort(runs["key"], kind="stable")]
    is_group_start = np.append(True, records["key"][1:] != records["key"][:-1])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    merged = records[group_starts]
    merged["size"] = np.add.reduceat(records["size"], group_starts)
    merged["rank"] = np.minimum.reduceat(records["rank"], group_starts)
    has_min_rank = records["rank"] == merged["rank"][group_ids]
    merged["row"] = np.minimum.reduceat(
        np.where(has_min_rank, records["row"], _NO_ID), group_starts
    )
    return merged


def _partition_run(run: np.ndarray, parent_node: int, parts: int) -> pa.Table:
    """Partition a run by the digest ranges of the next level."""
    prefixes = run["key"].astype("S4").view(">u4").astype(np.int64)
    part_ids, sizes = np.unique(prefixes * parts >> 32, return_counts=True)
    chunks = to_binary_array(
        run.view(np.uint8), sizes_to_offsets(sizes) * _RECORD.itemsize
    )
    return pa.table(
        {"node": np.full(len(part_ids), parent_node), "part": part_ids, "run": chunks}
    )


def _extract_duplicate_groups(received: pa.Table) -> pa.Table:
    merged = _merge_runs(_decode_records(received))
    groups = merged[merged["size"] > 1]
    keys = to_binary_array(groups["key"], np.arange(len(groups) + 1))
    return pa.table(
        {
            "key": keys,
            "rank": groups["rank"],
            "kept_row": groups["row"],
            "size": groups["size"],
        }
    )
