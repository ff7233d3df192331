from collections import Counter

import numpy as np
from pyarrow import parquet
from pyspark.sql.functions import lit

from tailrace.functions.columns import create_literal_df
from tailrace.llm import embedding_dedup, queries
from tailrace.llm.embedding_dedup import CrossPolytopeLSH, cluster_similar_vectors
from tests.llm.support import CONFLICTING_COLUMNS, reference_connected_components
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_embedding_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return Counter(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def test_lsh_has_high_recall_at_threshold_and_few_false_positives():
    base, orthogonal = np.random.default_rng(4).normal(size=(2, 10_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    base_buckets, similar_buckets, orthogonal_buckets = map(
        CrossPolytopeLSH().buckets, (base, similar, orthogonal)
    )

    def collision_rate(left, right):
        return (
            ((left == right[:, :, :1]) | (right == left[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        collision_rate(base_buckets, similar_buckets) > 0.999
        and collision_rate(base_buckets, orthogonal_buckets) < 0.001
    )


def test_counts_edges_once_for_multi_tile_cluster_chain_and_duplicates(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=24) + 0.14 * rng.normal(size=(150, 24))
    chain = [
        [np.cos(0.15 * step), np.sin(0.15 * step), *[0] * 22] for step in range(20)
    ]
    vectors = np.vstack(
        [
            cluster,
            chain,
            cluster[:5].repeat(8, axis=0),
            3 * cluster[:3],
            rng.normal(size=(80, 24)),
        ]
    )
    ids = rng.permutation(len(vectors)) - 50
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    result_df = cluster_similar_vectors(
        create_literal_df(spark, SCHEMA, rows), within=["label"], tile_side=16
    )
    assert to_multiset(result_df) == brute_force_embedding_dedup(rows)


def test_counts_edges_once_across_overlapping_clusters(spark):
    low_rank_vectors = np.pad(
        np.random.default_rng(7).normal(size=(700, 3)), ((0, 0), (0, 13))
    )
    rows = [
        (vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(low_rank_vectors)
    ]
    result_df = cluster_similar_vectors(
        create_literal_df(spark, SCHEMA, rows),
        family=CrossPolytopeLSH(tables=16),
        tile_side=32,
    )
    assert to_multiset(result_df) == brute_force_embedding_dedup(rows)


def test_compares_near_duplicates_in_one_bucket_not_every_hash_table(
    spark, monkeypatch
):
    member_counts = []
    compare_in_tiles = embedding_dedup.compare_in_tiles

    def compare_in_tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_in_tiles_spy)
    rng = np.random.default_rng(8)
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(300, 64))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(cluster)]
    assert to_multiset(
        cluster_similar_vectors(create_literal_df(spark, SCHEMA, rows))
    ) == brute_force_embedding_dedup(rows)
    assert member_counts == [len(rows)]


def test_invalid_vectors_and_null_keys_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    matching_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    vectors_df = create_literal_df(spark, SCHEMA, rows + matching_rows).withColumns(
        {name: lit(1) for name in (*CONFLICTING_COLUMNS, "scope")}
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]
    assert to_multiset(
        cluster_similar_vectors(vectors_df, within=["label"])
    ) == Counter(expected)
    assert cluster_similar_vectors(vectors_df.limit(0)).isEmpty()


def test_compares_high_dimensional_float_vectors_with_extreme_norms_as_doubles(spark):
    rng = np.random.default_rng(6)
    directions = rng.normal(size=(4, 1, 1500)) + 0.1 * rng.normal(size=(4, 3, 1500))
    vectors = (
        (directions * np.array([[1e37], [1.0], [1e-37]]))
        .astype(np.float32)
        .reshape(12, -1)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    result_df = cluster_similar_vectors(
        create_literal_df(spark, SCHEMA.replace("double", "float"), rows)
    )
    assert (
        to_multiset(result_df)
        == brute_force_embedding_dedup(rows)
        == Counter((n, 2, n - n % 3, n % 3 == 0) for n in range(12))
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [
        tuple(row.values())
        for row in parquet.read_table(corpus_dir / "embeddings.parquet").to_pylist()
    ]
    assert to_multiset(
        queries.embedding_dedup(spark, str(corpus_dir))
    ) == brute_force_embedding_dedup(rows)
