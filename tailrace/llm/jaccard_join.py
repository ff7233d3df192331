"""Near-duplicate clustering using an exact Jaccard join over word shingles, with token-combination prefix filtering.

1. Deduplicate documents with identical word sequences, keeping one representative.
2. Count shingle frequencies across all representatives and compute prefix signatures for each set.
3. Bucket the sets by signature and verify each member against the bucket's most central set.
   This connects a large group of near-duplicates in linear time.
4. Compare sets that are still outside their bucket centre's cluster with all bucket members,
   tile by tile. Verify the candidate pairs that pass the size, position and bitmap filters.

Pairs already in the same cluster are skipped, as they cannot change the result. All other pairs are considered.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    size,
    struct,
)

from tailrace.llm.arrays import (
    hash_values,
    find_first_per_group,
    binary_to_matrix,
    make_hash_multipliers,
    sizes_to_offsets,
    split_words,
    hash_words,
)
from tailrace.llm.blocks import (
    Block,
    Columns,
    KeyQuery,
    WordBlocks,
    build_frequency_query,
)
from tailrace.llm.components import connected_components
from tailrace.llm.frames import filter_by_keys, scratch_space
from tailrace.llm.prefixes import max_missing_tokens, build_prefix_signatures
from tailrace.llm.tiles import TILE_SIZE, Side, compare_in_tiles
from tailrace.storage.folders import materialize
from tailrace.storage.staging import Staging

_KEYS_PER_SHARD = 1_500_000
_BITMAP_BITS = 1024
_FIRST_PARTNERS = 8
_SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "id": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "bitmap": pa.binary(),
        "bucket": pa.list_(pa.int64()),
        "reach": pa.list_(pa.int64()),
    }
)
_SETS_SCHEMA = "doc_id long, size long, id long, shingles array<long>, bitmap binary, bucket array<long>, reach array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the cluster) for every row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each document becomes a set of 64-bit
    hashes of its ``shingle_words``-word shingles; a shorter document becomes a single shingle.
    Two documents are linked if their exact Jaccard similarity is at least ``similarity``.

    Null or blank text has an empty set and is never linked. Rows with a null id are never linked either,
    and get a null ``component_id``. Rows that share an id keep their own sets but form one graph node.
    """
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    with scratch_space(docs.sparkSession, "jaccard-join") as scratch:
        sets = _build_set_signatures(docs, shingle_words, threshold, scratch)
        roots = _cluster_representatives(
            sets.filter(isnotnull("bitmap")), threshold, tile_side, scratch
        )
        clusters = _with_root(sets, "id", roots, "component_id")
        return materialize(
            clusters.select("doc_id", col("size").alias("n_shingles"), "component_id"),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Rows with a null id are kept."""
    clusters = cluster_near_duplicates(docs, shingle_words, similarity)
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return filter_by_keys(docs, [col("doc_id")], duplicate_ids, "left_anti")


def _build_set_signatures(
    docs: DataFrame, width: int, threshold: Fraction, scratch: Staging
) -> DataFrame:
    """Return each row's set size and representative ``id``.

    Shingles, bitmaps and prefix signatures are populated only for representatives that may have a match.
    """
    with scratch_space(docs.sparkSession, "shingles") as word_staging:
        blocks = WordBlocks.store(
            docs,
            lambda texts: split_words(pc.ascii_lower(texts)),
            word_staging.new_path(),
        )
        request_dtypes = {"high": np.uint64, "low": np.uint64, "doc": np.int64}
        duplicate_query = KeyQuery(
            _build_duplicate_requests,
            request_dtypes,
            _choose_representatives,
            {"smallest": np.int64, "chosen": np.bool_},
        )
        frequency_query = build_frequency_query(
            partial(_get_representative_shingles, width=width), "magnitude"
        )
        blocks = blocks.consult(duplicate_query, blocks.n_docs / _KEYS_PER_SHARD)
        blocks = blocks.consult(frequency_query, blocks.n_words / _KEYS_PER_SHARD)
        return scratch.keep(
            blocks.map(
                partial(_compute_block_signatures, width=width, threshold=threshold),
                _SETS_SCHEMA,
            )
        )


class _HashedDocuments:
    """A block's documents as word hashes. Non-empty documents with an id are grouped by content digest."""

    def __init__(self, block: Block) -> None:
        hashes = hash_words(block.words)[0][block.slots]
        self.words = [hashes[start:end] for start, end in pairwise(block.bounds)]
        self.ids = block.doc_ids.fill_null(0).to_numpy()
        self.named = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self.digest = hash_values(self.words)
        self.grouped = np.flatnonzero(self.named & (np.diff(block.bounds) > 0))
        first_indices, self.group = find_first_per_group(
            self.digest[:, self.grouped], [self.ids[self.grouped]]
        )
        self.firsts = self.grouped[first_indices]


def _build_duplicate_requests(block: Block) -> tuple[np.ndarray, Columns]:
    docs = _HashedDocuments(block)
    high, low = docs.digest[:, docs.firsts]
    return high, {"high": high, "low": low, "doc": docs.ids[docs.firsts]}


def _choose_representatives(
    high: np.ndarray, low: np.ndarray, doc: np.ndarray
) -> Columns:
    first_indices, group = find_first_per_group([high, low], [doc])
    return {
        "smallest": doc[first_indices][group],
        "chosen": first_indices[group] == np.arange(len(doc)),
    }


def _build_shingle_set(words: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    if not len(words):
        return words
    shingles = np.sort(np.correlate(words, multipliers[: len(words)]))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _concat_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *sets])


def _get_representative_shingles(
    block: Block, smallest: np.ndarray, chosen: np.ndarray, width: int
) -> np.ndarray:
    docs = _HashedDocuments(block)
    multipliers = make_hash_multipliers(width)
    return _concat_sets(
        [
            _build_shingle_set(docs.words[row], multipliers)
            for row in docs.firsts[chosen]
        ]
    )


def _compute_block_signatures(
    block: Block,
    smallest: np.ndarray,
    chosen: np.ndarray,
    magnitude: np.ndarray,
    width: int,
    threshold: Fraction,
) -> pa.Table:
    docs = _HashedDocuments(block)
    multipliers = make_hash_multipliers(width)
    sets = [_build_shingle_set(words, multipliers) for words in docs.words]
    sizes = np.array([len(shingles) for shingles in sets])
    representatives = docs.firsts[chosen]
    magnitudes = magnitude[
        np.unique(
            _concat_sets([sets[row] for row in representatives]), return_inverse=True
        )[1]
    ]
    columns = {
        name: [None] * len(sets) for name in ("shingles", "bitmap", "bucket", "reach")
    }
    for row, (start, end) in zip(
        representatives, pairwise(sizes_to_offsets(sizes[representatives]).tolist())
    ):
        if np.count_nonzero(magnitudes[start:end] == 0) <= max_missing_tokens(
            end - start, threshold
        ):
            signatures = build_prefix_signatures(
                sets[row], magnitudes[start:end], threshold
            )
            bits = ((sets[row] >> 16) % _BITMAP_BITS).astype(np.intp)
            columns["shingles"][row] = sets[row].view(np.int64)
            columns["bitmap"][row] = np.packbits(
                np.bincount(bits, minlength=_BITMAP_BITS) % 2
            ).tobytes()
            columns["bucket"][row] = np.fromiter(signatures, np.uint64).view(np.int64)
            columns["reach"][row] = np.fromiter(signatures.values(), np.int64)
    ids = docs.ids.copy()
    ids[docs.grouped] = smallest[docs.group]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "size": sizes,
            "id": pa.array(ids, mask=~docs.named),
            **columns,
        },
        _SETS,
    )


def _cluster_representatives(
    sets: DataFrame, threshold: Fraction, tile_side: int, scratch: Staging
) -> DataFrame:
    """Return the component root of every representative that is connected to a smaller id."""
    entries = sets.select("id", "size", inline(arrays_zip("bucket", "reach")))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.min(struct(col("size") - col("reach"), "id"))["id"].alias("centre"),
    )
    members = scratch.keep(
        entries.join(scratch.keep(buckets.filter("members > 1")), "bucket")
        .filter("id != centre")
        .filter(
            _meets_threshold(col("reach"), col("size") + col("least_size"), threshold)
        )
        .drop("members", "least_size")
    )
    roots = connected_components(
        _verify_pairs(members.select("id", "centre"), sets, threshold), scratch
    )

    # Verify only each set's top candidates first, so that a clique is connected without enumerating all its pairs.
    max_candidates = _FIRST_PARTNERS
    while True:
        labelled = _with_root(
            _with_root(members, "id", roots, "root"), "centre", roots, "centre_root"
        )
        labelled = labelled.withColumn(
            "target", col("root") != col("centre_root")
        ).drop("centre", "centre_root")
        compare = partial(
            _find_candidates, threshold=threshold, partners=max_candidates
        )
        schema = "id long, partner long, waiting boolean"
        pairs = scratch.keep(
            compare_in_tiles(
                labelled,
                sets.select("id", "bitmap"),
                compare,
                schema,
                scratch,
                tile_side,
            )
        )
        n_pairs, has_more = pairs.agg(count("*"), bool_or("waiting")).first()
        if n_pairs:
            roots = connected_components(
                roots.union(_verify_pairs(pairs.drop("waiting"), sets, threshold)),
                scratch,
            )
        if not has_more:
            return roots
        max_candidates *= _FIRST_PARTNERS


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their overlap and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _with_root(df: DataFrame, node: str, roots: DataFrame, name: str) -> DataFrame:
    return df.join(roots.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct id pairs whose shingle sets meet the Jaccard threshold."""
    shingles = sets.select("id", "shingles")
    distinct_pairs = pairs.select(
        greatest(*pairs.columns).alias("one"), least(*pairs.columns).alias("other")
    ).distinct()
    joined = distinct_pairs.join(shingles.toDF("one", "these"), "one").join(
        shingles.toDF("other", "those"), "other"
    )
    overlap = size(array_intersect("these", "those")).cast("long")
    return joined.filter(
        _meets_threshold(overlap, size("these") + size("those"), threshold)
    ).select("one", "other")


def _find_candidates(
    members: Side, targets: Side, threshold: Fraction, partners: int
) -> Side:
    """Return each target's top ``partners`` candidates from other clusters, and whether more candidates remain."""
    size_sums = targets["size"][:, None] + members["size"]
    max_overlap = np.minimum(targets["reach"][:, None], members["reach"])
    target_idx, member_idx = np.nonzero(
        (targets["root"][:, None] != members["root"])
        & _meets_threshold(max_overlap, size_sums, threshold)
    )
    has_more = False
    if len(target_idx):
        # Each differing bit between two parity bitmaps implies a shingle that is in only one of the sets.
        bitmap_xor = (
            binary_to_matrix(targets["bitmap"], np.uint64)[target_idx]
            ^ binary_to_matrix(members["bitmap"], np.uint64)[member_idx]
        )
        distance = np.bitwise_count(bitmap_xor).sum(axis=1, dtype=np.int64)
        order = np.lexsort([members["id"][member_idx], distance, target_idx])
        order = order[
            _meets_threshold(
                (size_sums[target_idx, member_idx] - distance) // 2,
                size_sums[target_idx, member_idx],
                threshold,
            )[order]
        ]
        target_idx = target_idx[order]
        member_idx = member_idx[order]
        in_top_k = (
            np.arange(len(target_idx)) - np.searchsorted(target_idx, target_idx)
            < partners
        )
        target_idx = target_idx[in_top_k]
        member_idx = member_idx[in_top_k]
        has_more = not in_top_k.all()
    return {
        "id": targets["id"][target_idx],
        "partner": members["id"][member_idx],
        "waiting": np.full(len(target_idx), has_more),
    }
