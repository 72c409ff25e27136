"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its closest buckets. Queries and vectors are
cogrouped into tiles of bounded size, where candidates are ranked exactly. The number of probes needed depends on
how clustered the data is, so it is tuned against a brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkeel.llm.cross_polytope import CrossPolytopeTables
from churnkeel.llm.frames import attach, checkpoint_to_storage
from churnkeel.plans.frames import aggregate, with_columns, project, union
from churnkeel.plans.tasks import pickle_module_by_value

BLOCK_ROWS = 512
_SCORED_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_EXPANSION_FACTOR = 4
_MAX_BUFFER_ELEMENTS = 2**21

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index over a table with ``vec_id`` and ``embedding``, storing each valid row with its ``buckets``.

    A row is excluded from both indexing and querying if its id is null or its vector is null, zero, or has a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and an id with several
    vectors is ranked by its best score. Other columns are ignored.
    """

    rows: DataFrame
    tables: CrossPolytopeTables
    dimensions: int
    count: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        tables: int = 8,
        bucket_rows: int = 128,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build the index, scaling the bucket count so that each bucket holds about ``bucket_rows`` vectors."""
        vectors = checkpoint_to_storage(_filter_valid_embeddings(embeddings))
        count, dimensions = aggregate(
            vectors, [], n="count(*)", dimensions="coalesce(max(size(vector)), 1)"
        ).first()
        hash_tables = CrossPolytopeTables.draw(
            dimensions, count / bucket_rows, tables, seed
        )
        return cls(
            checkpoint_to_storage(_with_buckets(vectors, hash_tables, dimensions, 1)),
            hash_tables,
            dimensions,
            count,
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        *,
        min_recall: float = 0.96,
        sample_size: int = 200,
    ) -> tuple[int, float]:
        """Return the number of probes per table needed to reach ``min_recall`` at ``k``, and the measured recall.

        Ground truth comes from a brute-force search for up to ``sample_size`` queries, sampled by hash. The probes
        cover at least ``2 * k`` rows on average, so that a very small index returns all of its rows.
        """
        sample = (
            _filter_valid_embeddings(queries)
            .orderBy(F.xxhash64("id", "vector"))
            .limit(sample_size)
            .toArrow()
        )
        ground_truth = _top_k_per_query(self._compare_with_all(sample, k), k)
        neighbours = self.rows.join(
            F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
        )
        neighbours = aggregate(
            neighbours, ["query_id", "vec_id"], buckets="min(buckets)"
        ).collect()
        query_ids = sample["id"].to_pylist()
        vectors = _to_matrix(sample, self.dimensions)
        probes = math.ceil(self.tables.buckets * 2 * k / max(self.count, 2 * k))
        while True:
            probed_buckets = {
                query_id: set(buckets.flat)
                for query_id, buckets in zip(
                    query_ids, self.tables.probe(vectors, probes)
                )
            }
            n_missed = sum(
                probed_buckets[neighbour.query_id].isdisjoint(neighbour.buckets)
                for neighbour in neighbours
            )
            if (
                recall := 1 - n_missed / max(len(neighbours), 1)
            ) >= min_recall or probes >= self.tables.buckets:
                return probes, recall
            probes = math.ceil(1.2 * probes)

    def search(
        self, queries: DataFrame, k: int, probes: int, *, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        A query never matches its own id, and ties go to the smaller id. Large buckets are split into blocks of
        ``block_rows`` vectors or queries, and every query block is compared with every vector block.

        A query gets fewer than ``k`` rows only if there are fewer than ``k`` other ids. Queries with too few matches
        are retried with more probes, falling back to brute force as soon as they fit into one block.
        """
        pending = checkpoint_to_storage(_filter_valid_embeddings(queries))
        completed = []
        matches = checkpoint_to_storage(
            _top_k_per_query(
                self._compare_in_buckets(pending, k, probes, block_rows), k
            )
        )
        while True:
            completed_ids = matches.filter(f"rank = {k}").select("query_id")
            pending = checkpoint_to_storage(
                pending.join(completed_ids, F.col("id") == F.col("query_id"), "anti")
            )
            if not (n_pending := pending.count()):
                return union([*completed, matches])
            completed.append(matches.join(completed_ids, "query_id", "semi"))
            if n_pending <= block_rows:
                return union(
                    [
                        *completed,
                        _top_k_per_query(
                            _deduplicate_pairs(
                                self._compare_with_all(pending.toArrow(), k)
                            ),
                            k,
                        ),
                    ]
                )
            probes *= _EXPANSION_FACTOR
            matches = checkpoint_to_storage(
                _top_k_per_query(
                    _deduplicate_pairs(
                        self._compare_in_buckets(pending, k, probes, block_rows)
                    ),
                    k,
                )
            )
            if probes >= self.tables.buckets:
                return union([*completed, matches])

    def _compare_with_all(self, query_block: pa.Table, k: int) -> DataFrame:
        """Return the top scores for a block of queries in each batch of indexed rows, without a shuffle."""
        dimensions = self.dimensions

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_pairs(
                    query_block, pa.table(batch), k, dimensions
                ).to_batches()

        return self.rows.select("id", "vector").mapInArrow(
            score_batches, _SCORED_PAIR_SCHEMA
        )

    def _compare_in_buckets(
        self, queries: DataFrame, k: int, probes: int, block_rows: int
    ) -> DataFrame:
        """Return each query's top scores in every tile of the buckets it probes."""
        dimensions = self.dimensions
        bucketed_queries = checkpoint_to_storage(
            _with_buckets(queries, self.tables, dimensions, probes)
        )
        query_rows, index_rows = (
            project(df, "id", "vector", bucket="explode(buckets)")
            for df in (bucketed_queries, self.rows)
        )
        block_count_expr = f"ceil(count(*) / {block_rows})"
        block_counts = checkpoint_to_storage(
            aggregate(query_rows, ["bucket"], asks=block_count_expr).join(
                aggregate(index_rows, ["bucket"], holds=block_count_expr), "bucket"
            )
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            salted = with_columns(
                attach(df, block_counts, ["bucket"]),
                **{salt_col: f"pmod(xxhash64(id), {salt_col})"},
            )
            return with_columns(
                salted, **{replica_col: f"explode(sequence(0L, {replica_col} - 1))"}
            ).groupBy("bucket", "asks", "holds")

        cogrouped = group_by_tile(query_rows, "asks", "holds").cogroup(
            group_by_tile(index_rows, "holds", "asks")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _top_k_pairs(left, right, k, dimensions),
            _SCORED_PAIR_SCHEMA,
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, *, min_recall: float = 0.96
) -> DataFrame:
    """Build, tune and search a :class:`NeighbourIndex`; ``sample_recall`` reports the measured recall."""
    index = NeighbourIndex.build(embeddings)
    probes, recall = index.tune(queries, k, min_recall=min_recall)
    return index.search(queries, k, probes).withColumn("sample_recall", F.lit(recall))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = project(embeddings, id="bigint(vec_id)", vector="embedding")
    return vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    ).distinct()


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    """Return the vectors as a float64 matrix, truncated or zero-padded to ``dimensions`` columns."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix[:, :dimensions]


def _with_buckets(
    vectors: DataFrame, tables: CrossPolytopeTables, dimensions: int, probes: int
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _MAX_BUFFER_ELEMENTS // (len(tables.signs) * probes))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            buckets = tables.probe(_to_matrix(chunk, dimensions), probes)
            offsets = np.arange(0, buckets.size + 1, buckets[0].size, dtype=np.int32)
            yield chunk.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    return vectors.mapInArrow(
        assign_buckets,
        with_columns(vectors, buckets="CAST(NULL AS array<long>)").schema,
    )


def _top_k_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, plus one per duplicate id so that ``k`` distinct ids remain.

    Rounding in a matrix product varies by position, so it is only used to build a shortlist. Scores are then
    summed in component order, which gives a pair the same score in every tile and keeps ties exact.
    """
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = _to_matrix(queries, dimensions)
    candidate_matrix = _to_matrix(candidates, dimensions)
    k += len(candidate_ids) - len(np.unique(candidate_ids))
    non_self_mask = query_ids[:, None] != candidate_ids
    approx_scores = np.where(non_self_mask, query_matrix @ candidate_matrix.T, -np.inf)
    tolerance = (
        1e-12
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(candidate_matrix).max(initial=0)
    )
    threshold = (
        np.partition(approx_scores, -k)[:, -k, None] - tolerance
        if len(candidate_ids) > k
        else -np.inf
    )
    query_idx, candidate_idx = np.nonzero(non_self_mask & (approx_scores >= threshold))
    scores = np.empty(len(query_idx))
    chunk_size = max(1, _MAX_BUFFER_ELEMENTS // dimensions)
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            query_matrix[query_idx[chunk]] * candidate_matrix[candidate_idx[chunk]],
            axis=1,
        )[:, -1]
    order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": candidate_ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _deduplicate_pairs(scored_pairs: DataFrame) -> DataFrame:
    return aggregate(scored_pairs, ["query_id", "vec_id"], score="max(score)")


def _top_k_per_query(scored_pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vectors per query. Spark also applies the limit before the shuffle, keeping windows small."""
    window = "OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    top_pairs = with_columns(scored_pairs, place=f"dense_rank() {window}").filter(
        f"place <= {k}"
    )
    return project(
        _deduplicate_pairs(top_pairs),
        "query_id",
        rank=f"row_number() {window}",
        vec_id="vec_id",
        score="score",
    )
