"""Near-duplicate vector detection using multiprobe cross-polytope LSH, verified by exact cosine similarity.

Each hash rotates a vector with three rounds of sign flips and Hadamard transforms and returns the
nearest signed axis. A table's bucket key combines several such hashes. Each vector has one home
bucket per table and also probes the next closest buckets. Candidates are compared by matrix products
in tiles of bounded size, which emit neighbour counts and spanning edges instead of a list of pairs.

Near duplicates collide in most tables. They are therefore grouped into *canopies* (the ``crowd``
column), each of which is compared once, and the tables only handle pairs from different canopies.

See Andoni et al., "Practical and optimal LSH for angular distance" (2015).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from tailrace.functions.columns import all_of, quoted
from tailrace.llm.arrays import to_binary_array, binary_to_matrix
from tailrace.llm.components import connected_components, find_local_roots
from tailrace.llm.frames import scratch_space, split_by_possible_match
from tailrace.llm.tiles import Side, compare_in_tiles
from tailrace.operators.lookups import lookup
from tailrace.storage.folders import materialize
from tailrace.storage.staging import Staging

_VECTORS_AT_ONCE = 1024
_AXES_PER_HASH = 3
# Canopies are treated as the buckets of an extra table that precedes the LSH tables.
_CROWD_TABLE = -1


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """The LSH family. The defaults miss under 1 in 1,000 pairs at a cosine similarity of 0.98, and fewer above it."""

    tables: int = 10
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(
            self.tables, self.hashes
        ) < 1 or not 1 <= self.probes <= 1 + self.hashes * (_AXES_PER_HASH - 1):
            raise ValueError(
                "there must be a table and a hash, and 1 to 1 + 2 * hashes probes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. The first probe is the vector's home bucket.

        Ids wrap at 32 bits. Overflow can only merge buckets, so no candidate pair is lost.
        """
        padded_dim = max(8, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        flips = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, padded_dim, 1)
        )
        return np.stack(
            [
                self._probed([_apply_random_rotation(padded, signs) for signs in table])
                for table in flips
            ],
            axis=1,
        )

    def _probed(self, rotations: list[np.ndarray]) -> np.ndarray:
        rotated = np.stack(rotations).transpose(2, 0, 1)
        axes = np.argsort(-np.abs(rotated), axis=2, kind="stable")[
            :, :, :_AXES_PER_HASH
        ]
        projections = np.take_along_axis(rotated, axes, axis=2)
        digits = (2 * axes + (projections < 0)) * (
            2 * rotated.shape[2] + 1
        ) ** np.arange(self.hashes)[:, None]
        home_bucket = digits[:, :, 0].sum(axis=1, keepdims=True)
        # Each probe swaps one hash for a runner-up axis. Smaller margins are more likely to find a neighbour.
        deltas = (digits[:, :, 1:] - digits[:, :, :1]).reshape(len(home_bucket), -1)
        margins = (
            np.abs(projections[:, :, :1]) - np.abs(projections[:, :, 1:])
        ).reshape(len(home_bucket), -1)
        best_probes = np.argsort(margins, axis=1, kind="stable")[:, : self.probes - 1]
        return np.hstack(
            [home_bucket, home_bucket + np.take_along_axis(deltas, best_probes, axis=1)]
        ).astype(np.int32)


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    family: CrossPolytopeLSH = CrossPolytopeLSH(),
    tile_side: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if they are found to have a double-precision cosine similarity of at least
    ``threshold``, have the same dimension, and have equal, non-null values in the ``within`` columns.
    ``n_links`` counts a row's direct links. ``component_id`` is the smallest id in its connected
    component, and the row with that id is kept.

    A vector that is null, empty or zero, contains a null or non-finite value, or has no id is never
    linked. Duplicate rows are linked to each other. Rows with the same id belong to the same component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scope_cols = [col(quoted(name)) for name in within]
    is_valid = all_of(
        [
            isnotnull("vec_id"),
            *map(isnotnull, scope_cols),
            _is_finite_nonzero(col("embedding")),
        ]
    )
    df = vectors.select(
        col("vec_id").cast("long"),
        struct(
            size("embedding"),
            *[column.alias(f"by{n}") for n, column in enumerate(scope_cols)],
        ).alias("scope"),
        when(is_valid, col("embedding")).alias("embedding"),
    )
    fingerprint = struct(
        *[
            xxhash64(lit(seed), "scope", "embedding").alias(f"h{seed}")
            for seed in range(2)
        ]
    )
    df = df.withColumn("copy", when(isnotnull("embedding"), fingerprint))
    precision = (
        np.float32
        if df.schema["embedding"].dataType.elementType == FloatType()
        else np.float64
    )

    with scratch_space(vectors.sparkSession, "embedding-dedup") as staging:
        grouped = df.dropna(subset="copy").groupBy("copy", "scope", "embedding")
        distinct = grouped.agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        schema = f"{distinct.drop('embedding').schema.toDDL()}, vector binary, codes array<int>"
        hashed = distinct.mapInArrow(
            lambda batches: _hash_vectors(batches, family), schema
        )
        hashed = staging.keep(hashed.withColumn("id", monotonically_increasing_id()))

        members = _build_comparison_buckets(
            _assign_canopies(hashed, family.probes, staging), staging
        )
        payloads = hashed.select("id", "node", "copies", "vector", "codes")
        verify = partial(
            _verify_tile, threshold=threshold, probes=family.probes, precision=precision
        )
        schema = "id long, links long, node long, root long"
        matches = staging.keep(
            compare_in_tiles(members, payloads, verify, schema, staging, tile_side)
        )

        link_counts = hashed.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        by_fingerprint = staging.keep(
            link_counts.select("copy", "node", n_links.alias("n_links"))
        )
        linked = staging.keep(
            lookup(df, by_fingerprint, ["copy"], unique=True).select(
                "vec_id", "node", "n_links"
            )
        )
        edges = (
            matches.select("node", "root")
            .union(linked.select("vec_id", "node"))
            .filter("node != root")
            .distinct()
        )
        roots = connected_components(edges, staging).toDF("vec_id", "root")
        result = linked.join(roots, "vec_id", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            isnull("root").alias("kept"),
        )
        return materialize(result, "vector-links")


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _apply_random_rotation(columns: np.ndarray, flips: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform to each column, once for each set of signs."""
    for signs in flips:
        columns = columns * signs
        for level in range(len(columns).bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], family: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), _VECTORS_AT_ONCE):
                yield _with_buckets(dim_batch.slice(start, _VECTORS_AT_ONCE), family)


def _with_buckets(batch: pa.RecordBatch, family: CrossPolytopeLSH) -> pa.RecordBatch:
    raw_vectors = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
    vectors = raw_vectors.astype(np.float64)
    # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    codes = family.buckets(vectors)
    offsets = np.arange(len(batch) + 1)
    # float32 values can be squared in float64 without scaling, so serialize them unchanged at half the size.
    payload = raw_vectors if raw_vectors.dtype == np.float32 else vectors
    return (
        batch.drop_columns("embedding")
        .append_column("vector", to_binary_array(payload, offsets * vectors[0].size))
        .append_column(
            "codes", pa.ListArray.from_arrays(offsets * codes[0].size, codes.ravel())
        )
    )


def _assign_canopies(hashed: DataFrame, probes: int, staging: Staging) -> DataFrame:
    """Return ``bucket``, ``id``, ``home`` and ``crowd`` for every probe of a bucket with collisions.

    Each vector gets a pseudorandom priority (``lot``). Its canopy (``crowd``) is the minimum priority
    among the vectors whose home bucket it probes.
    """
    probe_rows = hashed.select(
        "id", "node", "scope", posexplode("codes").alias("number", "code")
    ).select(
        struct("scope", floor(col("number") / probes).alias("table"), "code").alias(
            "bucket"
        ),
        "id",
        (col("number") % probes == 0).alias("home"),
        F.hash("node").alias("lot"),
    )
    min_priority = F.min(when(col("home"), col("lot")))
    shared_buckets = staging.keep(
        probe_rows.groupBy("bucket")
        .agg(when(count("*") > 1, min_priority).alias("lowest"))
        .dropna()
    )
    candidates, _ = split_by_possible_match(
        probe_rows.drop("lot"), col("bucket"), shared_buckets
    )
    collisions = staging.keep(candidates.join(shared_buckets, "bucket"))
    canopies = collisions.groupBy("id").agg(F.min("lowest").alias("crowd"))
    return staging.keep(collisions.drop("lowest").join(canopies, "id"))


def _build_comparison_buckets(collisions: DataFrame, staging: Staging) -> DataFrame:
    """Return one bucket per canopy, plus the LSH buckets that span multiple canopies.

    In an LSH bucket, the targets are the vectors outside its largest canopy.
    """
    sizes = collisions.groupBy("bucket", "crowd").count()
    largest_canopy = when(count("*") > 1, F.max(struct("count", "crowd"))["crowd"])
    mixed = collisions.join(
        staging.keep(
            sizes.groupBy("bucket").agg(largest_canopy.alias("largest")).dropna()
        ),
        "bucket",
    )
    cross_canopy = mixed.select(
        "bucket",
        "id",
        "home",
        "crowd",
        (col("crowd") != col("largest")).alias("target"),
    )
    canopy_bucket = struct(
        "bucket.scope", lit(_CROWD_TABLE).alias("table"), col("crowd").alias("code")
    )
    within_canopy = collisions.select(
        canopy_bucket, "id", lit(True).alias("home"), "crowd", lit(True)
    ).distinct()
    members = cross_canopy.union(within_canopy)
    return staging.keep(
        members.withColumns(
            {"table": col("bucket.table"), "on_both_sides": col("target")}
        )
    )


def _verify_tile(
    members: Side, targets: Side, threshold: float, probes: int, precision: type
) -> Side:
    """Return the number of linked rows and the smallest reachable node within a tile, for each matched vector."""
    left, right = (
        binary_to_matrix(side["vector"], precision).astype(np.float64)
        for side in (members, targets)
    )
    cosines = (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
    is_canonical_pair = ~members["on_both_sides"][:, None] | (
        members["id"][:, None] < targets["id"]
    )
    src, dst = _deduplicate_pairs(
        members, targets, (cosines >= threshold) & is_canonical_pair, probes
    )
    combined = {
        name: np.concatenate([members[name], targets[name]])
        for name in ("id", "node", "copies")
    }
    dst = dst + len(left)
    n_links = np.bincount(
        np.append(src, dst),
        combined["copies"][np.append(dst, src)],
        len(combined["id"]),
    )
    node_order = np.argsort(combined["node"], kind="stable")
    node_ranks = np.argsort(node_order)
    matched, roots = (
        node_order[ranks]
        for ranks in find_local_roots(node_ranks[src], node_ranks[dst])
    )
    nodes = combined["node"]
    return {
        "id": combined["id"][matched],
        "links": n_links[matched].astype(np.int64),
        "node": nodes[matched],
        "root": nodes[roots],
    }


def _deduplicate_pairs(
    members: Side, targets: Side, is_match: np.ndarray, probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching pairs assigned to this tile, so that each is counted once however often it collides.

    A pair within one canopy is assigned to that canopy. Any other pair is assigned to the first table
    where either vector probes the other's home bucket, and if both do, to the bucket of the larger id.
    """
    table = members["table"][0]
    if table == _CROWD_TABLE:
        return np.nonzero(is_match)
    src, dst = np.nonzero(is_match & (members["crowd"][:, None] != targets["crowd"]))
    src_codes, dst_codes = (
        binary_to_matrix(side["codes"], np.int32) for side in (members, targets)
    )

    def probes_home(
        codes: np.ndarray,
        rows: np.ndarray,
        other_codes: np.ndarray,
        other_rows: np.ndarray,
        table_idx: int,
    ) -> np.ndarray:
        return (
            codes[rows, table_idx * probes : (table_idx + 1) * probes]
            == other_codes[other_rows, table_idx * probes, None]
        ).any(axis=1)

    for prev_table in range(table):
        if not len(src):
            break
        collided = probes_home(
            src_codes, src, dst_codes, dst, prev_table
        ) | probes_home(dst_codes, dst, src_codes, src, prev_table)
        src, dst = src[~collided], dst[~collided]
    ascending = members["id"][src] < targets["id"][dst]
    owned_by_dst = targets["home"][dst] & (
        ascending | ~probes_home(dst_codes, dst, src_codes, src, table)
    )
    owned_by_src = members["home"][src] & (
        ~ascending | ~probes_home(src_codes, src, dst_codes, dst, table)
    )
    return src[owned_by_dst | owned_by_src], dst[owned_by_dst | owned_by_src]
