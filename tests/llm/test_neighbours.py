import numpy as np
import pytest

from churnkeel.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from churnkeel.llm.neighbours import NeighbourIndex, find_nearest_neighbours
from churnkeel.llm.queries import embedding_neighbours
from tests.llm.support import make_frame, with_colliding_columns
from tests.support import read_pandas


def embeddings(spark, rows):
    return make_frame(spark, rows, vec_id="bigint", embedding="array<float>")


def recall(neighbours, vectors: np.ndarray, k: int) -> float:
    """Assert that scores are exact and return recall@k against brute force, querying every 20th vector."""
    dot_products = vectors[::20].astype(float) @ vectors.T.astype(float)
    assert [row.score for row in neighbours] == pytest.approx(
        [dot_products[row.query_id // 20, row.vec_id] for row in neighbours], rel=1e-12
    )
    dot_products[np.arange(len(dot_products)), np.arange(0, len(vectors), 20)] = -np.inf
    top_k = np.argsort(-dot_products)[:, :k]
    return (
        sum(row.vec_id in top_k[row.query_id // 20] for row in neighbours) / top_k.size
    )


def test_fast_transform_matches_hadamard_matrix():
    block = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(block, np.kron(block, block)) / 8**0.5
    )


def test_probe_sequence_starts_at_query_bucket_and_is_prefix_stable():
    tables = CrossPolytopeTables.draw(10, 20_000, 3, seed=1)
    vectors = np.random.default_rng(1).normal(size=(50, 10))
    probes = tables.probe(vectors, 300)
    assert tables.axes == (32, 32, 2) and len(set(probes[0].flat)) == 900
    assert (probes[..., :1] == tables.probe(7 * vectors, 1)).all() and (
        probes[..., :9] == tables.probe(vectors, 9)
    ).all()


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(60, 24))[
        rng.integers(60, size=3000)
    ] + 0.3 * rng.normal(size=(3000, 24))
    vectors = (directions * rng.uniform(0.7, 1.3, (3000, 1))).astype(np.float32)
    df = embeddings(spark, enumerate(vectors))
    index = NeighbourIndex.build(df, bucket_rows=8)
    queries_df = df.where("vec_id % 20 = 0")
    num_probes, _ = index.tune(queries_df, 10, sample_size=50)
    assert num_probes < index.tables.buckets / 50
    assert (
        recall(index.search(queries_df, 10, num_probes).collect(), vectors, 10) >= 0.9
    )


def test_splits_skewed_bucket_and_breaks_ties_by_smallest_id(spark):
    df = embeddings(spark, [(i, [0.1, 0.7, -0.3]) for i in range(120)])
    neighbours_df = NeighbourIndex.build(df, tables=2).search(
        df.where("vec_id < 30"), 3, 1, block_rows=16
    )
    expected = [
        (query_id, vec_id)
        for query_id in range(30)
        for vec_id in [i for i in range(4) if i != query_id][:3]
    ]
    assert [
        (row.query_id, row.vec_id)
        for row in neighbours_df.orderBy("query_id", "rank").collect()
    ] == expected


@pytest.mark.parametrize(
    "block_rows", [512, 8], ids=["compared with all", "probed more widely"]
)
def test_outlier_queries_return_k_neighbours(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=24) + 0.01 * rng.normal(size=(240, 24))).astype(
        np.float32
    )
    vectors[20::20] = rng.normal(size=(11, 24))
    df = embeddings(spark, enumerate(vectors))
    index = NeighbourIndex.build(df, tables=2)
    neighbours = index.search(
        df.where("vec_id % 20 = 0"), 20, 1, block_rows=block_rows
    ).collect()
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in range(0, 240, 20) for rank in range(1, 21)
    ]
    assert recall(neighbours, vectors, 20) >= 0.9


def test_deduplicates_neighbours_by_id(spark):
    df = embeddings(
        spark, [(0, [1.0]), (1, [9.0]), (1, [8.0]), (1, [7.0]), (2, [3.0]), (3, [2.0])]
    )
    neighbours = (
        NeighbourIndex.build(df, tables=1)
        .search(df.where("vec_id = 0"), 2, 1)
        .collect()
    )
    assert sorted(map(tuple, neighbours)) == [(0, 1, 1, 9.0), (0, 2, 2, 3.0)]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [(5, None), (6, []), (7, [0.0, -0.0]), (8, [1.0, None])]
    invalid_rows += [(9, [np.nan, 1.0]), (10, [-np.inf]), (None, [1.0])]
    df = with_colliding_columns(
        embeddings(
            spark,
            [(1, [1.0, 2.0]), (2, [3.0]), (2, [3.0]), (3, [-1.0, -2.0]), *invalid_rows],
        )
    )
    neighbours = (
        find_nearest_neighbours(df, df.where("vec_id NOT IN (2, 3)"), 20)
        .orderBy("rank")
        .collect()
    )
    assert [row[:4] for row in neighbours] == [(1, 1, 2, 3.0), (1, 2, 3, -5.0)]
    assert find_nearest_neighbours(df, df.limit(0), 20).isEmpty()
    assert find_nearest_neighbours(df.limit(0), df, 20).isEmpty()


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vectors = np.stack(
        read_pandas(data_dir, "embeddings").sort_values("vec_id").embedding
    )
    assert recall(embedding_neighbours(spark, data_dir).collect(), vectors, 20) >= 0.9
