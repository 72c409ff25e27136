"""Gradient-boosted trees with distributed histogram aggregation.

The model matrix is binned once, to about one byte per feature. Each pass then sums residuals by node and bin in
every partition, and the merged histograms determine the splits for a whole tree level. Fits in a hyperparameter
search share passes over the data, and sibling histograms are derived by subtraction.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, fields
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkeel.functions.scores import sigmoid
from churnkeel.functions.sql import array, literal, quote
from churnkeel.models.forest import input_columns
from churnkeel.models.growth import (
    Binning,
    Growth,
    advance_all,
    bin_edges,
    grow_in_task,
    hand_over,
)
from churnkeel.models.histograms import (
    HistogramRequest,
    bin_rows,
    catch_up,
    predict_margins,
    sum_histograms,
    sum_losses,
    to_blocks,
)
from churnkeel.models.preprocessing import FEATURES_COL, PACKED_COL, Preprocessing
from churnkeel.plans.frames import aggregate, with_columns, project
from churnkeel.plans.tasks import run_concurrently
from churnkeel.schema import ID, SCORE, TARGET
from churnkeel.session import parallelism, get_checkpoint_dir
from churnkeel.sources import files

logger = logging.getLogger(__name__)

# Every pass is a Spark job, so tasks need enough rows to amortize the scheduling overhead.
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 400_000
PASSES_PER_CHECKPOINT = 48
_EDGE_SAMPLE_ROWS = 10_000
_MAX_HASHED_INPUTS = 8
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters, named as they appear in candidate files.

    The algorithm follows Spark ML's ``GBTClassifier``. Trees grow level-wise, so ``num_leaves`` is enforced
    by limiting the depth. ``min_child_weight`` (a sum of Hessians, each at most 1/4) is converted to a row
    count, and ``gamma`` (a summed loss) to a mean gain on residuals scaled by 4. The first tree has
    weight 1; the learning rate applies from the second tree onward.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    num_leaves: int | None = None
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_samples: int = 20
    min_child_weight: float = 0.0
    gamma: float = 0.0

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.subsample, self.colsample_bytree)
        if (
            self.n_estimators < 1
            or self.gamma < 0
            or not all(0 < float(rate) <= 1 for rate in rates)
        ):
            raise ValueError(
                f"boosting needs a tree, a gamma of 0 or more, and rates above 0 and up to 1: {self}"
            )

    @classmethod
    def from_params(cls, params: Mapping) -> BoostingParams:
        """Build an instance from the supported, non-null parameters. Leaf-weight penalties are not supported."""
        supported = {field.name for field in fields(cls)}
        if ignored := sorted(set(params) - supported):
            logger.warning(
                "these boosting parameters have no effect: %s", ", ".join(ignored)
            )
        return cls(
            **{
                name: value
                for name, value in params.items()
                if name in supported and value is not None
            }
        )

    @property
    def depth(self) -> int:
        """The effective depth limit, accounting for ``num_leaves``. A ``max_depth`` below 1 is treated as 30."""
        limit = int(self.max_depth) if self.max_depth > 0 else 30
        return min(limit, int(math.log2(self.num_leaves))) if self.num_leaves else limit

    def growth(
        self, fit_id: int, binning: Binning, rows: int, inputs: int, seed: int
    ) -> Growth:
        return Growth(
            fit_id,
            binning,
            seed,
            n_trees=int(self.n_estimators),
            depth=self.depth,
            learning_rate=float(self.learning_rate),
            subsample=float(self.subsample),
            input_share=float(self.colsample_bytree),
            inputs=inputs,
            min_rows=max(
                1, int(self.min_child_samples), math.ceil(4 * self.min_child_weight)
            ),
            min_gain=8 * self.gamma / rows,
        )


class TreeEnsemble(tuple[np.ndarray, ...]):
    """Trees in boosting order, each an array of :data:`churnkeel.models.histograms.NODE_DTYPE`."""

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match Spark ML's ensemble API."""
        return len(self)


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A tree ensemble fitted on the columns of the model matrix."""

    preprocessing: Preprocessing
    trees: TreeEnsemble

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a churn probability column to raw rows."""
        return self.score_matrix(self.preprocessing.transform(df), output_col).drop(
            FEATURES_COL
        )

    def score_matrix(self, matrix_df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add a churn probability column to preprocessed rows."""
        input_col, trees = self._narrowest(matrix_df)

        def compute_margins(batch: pa.Array) -> pa.Array:
            return predict_margins(trees, batch)

        margins_df = matrix_df.withColumn(
            output_col, F.arrow_udf(compute_margins, "double")(input_col)
        )
        return with_columns(margins_df, **{output_col: sigmoid(quote(output_col))})

    def importances(self) -> list[float]:
        """Return each matrix column's fraction of the total split gain."""
        nodes = np.concatenate(self.trees)
        gains = np.bincount(
            nodes["column"], nodes["gain"], len(self.preprocessing.outputs)
        )
        return (gains / (gains.sum() or 1.0)).tolist()

    def losses(self, matrix_df: DataFrame) -> list[float]:
        """Return the mean log loss after each boosting round."""
        input_col, trees = self._narrowest(matrix_df)
        labelled_df = project(matrix_df, label=f"int({TARGET})", inputs=input_col)
        losses_df = labelled_df.mapInArrow(
            partial(sum_losses, trees), "tree bigint, n bigint, loss double"
        )
        return [
            loss
            for _, loss in sorted(
                aggregate(losses_df, ["tree"], loss="sum(loss) / sum(n)").collect()
            )
        ]

    def best_round(self, valid: DataFrame) -> BoostedModel:
        """Return the model truncated to the round with the lowest loss on the labelled matrix ``valid``."""
        losses = self.losses(valid)
        return BoostedModel(
            self.preprocessing,
            TreeEnsemble(self.trees[: losses.index(min(losses)) + 1]),
        )

    def _narrowest(self, matrix_df: DataFrame) -> tuple[str, list[np.ndarray]]:
        """Return the most compact input column and matching trees. For packed rows, one-hot splits become single-index ranges."""
        if PACKED_COL not in matrix_df.columns:
            return FEATURES_COL, list(self.trees)
        n_numeric = len(self.preprocessing.measures)
        categorical_steps = self.preprocessing.codes
        ranges = [
            (i, low, low + 1)
            for i, step in enumerate(categorical_steps, n_numeric)
            for low in range(len(step.categories))
        ]
        trees = [tree.copy() for tree in self.trees]
        for tree in trees:
            for node in np.flatnonzero(
                (tree["left"] > np.arange(len(tree))) & (tree["column"] >= n_numeric)
            ):
                tree["column"][node], tree["low"][node], tree["high"][node] = ranges[
                    tree["column"][node] - n_numeric
                ]
        return PACKED_COL, trees


def fit_boosted(
    preprocessing: Preprocessing,
    train: DataFrame,
    param_sets: Sequence[BoostingParams],
    seed: int,
    valid: DataFrame | None = None,
) -> list[BoostedModel]:
    """Fit one model per parameter set concurrently on a labelled model matrix.

    Every fit builds all ``n_estimators`` trees and is then truncated to its best round if ``valid`` has rows.
    Results are independent of row order and partitioning. ``train`` is scanned three times,
    so it should be materialized.
    """
    spark = train.sparkSession
    n_rows = train.count()
    n_cores = parallelism(train.sparkSession)
    if not n_rows:
        raise ValueError("there are no labelled rows to train on")
    n_numeric = len(preprocessing.measures)
    cardinalities = [len(step.categories) for step in preprocessing.codes]
    input_col = PACKED_COL if PACKED_COL in train.columns else FEATURES_COL
    # Hash a few features to distinguish rows with null or duplicate IDs. Quantize them to ignore rounding errors.
    quantized = ", ".join(
        f"floor(16 * get({input_col if i < n_numeric else FEATURES_COL}, {i}))"
        for i in range(_MAX_HASHED_INPUTS)
    )
    hash_expr = f"xxhash64({literal(f'boosting {seed}')}, {ID}, {quantized})"
    hashed_df = project(train, label=f"int({TARGET})", inputs=input_col, draw=hash_expr)
    edges = _estimate_bin_edges(hashed_df, n_rows, n_numeric)
    binning = Binning.of(edges, cardinalities, n_rows)
    growths = [
        params.growth(i, binning, n_rows, len(preprocessing.outputs), seed)
        for i, params in enumerate(param_sets)
    ]

    n_tasks = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
        n_cores * math.ceil(n_rows / MAX_ROWS_PER_TASK / n_cores),
    )
    packed_df = (
        hashed_df
        if input_col == PACKED_COL
        else with_columns(hashed_df, inputs=_compact_inputs(n_numeric, cardinalities))
    )
    chunks_df = packed_df.mapInArrow(
        partial(bin_rows, edges, binning.record), "piece binary"
    ).repartition(n_tasks)
    blocks = chunks_df.rdd.mapPartitions(partial(to_blocks, binning.record)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    # Fits within a group share passes over the data. Use enough groups to keep all cores busy.
    n_groups = min(len(growths), math.ceil(2 * n_cores / n_tasks))
    try:
        group_results = run_concurrently(
            spark,
            *(
                partial(_grow, spark, blocks, growths[i::n_groups])
                for i in range(n_groups)
            ),
        )
    finally:
        blocks.unpersist()

    trees_by_fit = (
        group_results[i % n_groups][i // n_groups] for i in range(len(growths))
    )
    models = [
        BoostedModel(preprocessing, TreeEnsemble(map(binning.unbinned, trees)))
        for trees in trees_by_fit
    ]
    if valid is None or valid.isEmpty():
        return models
    return run_concurrently(
        spark, *(partial(model.best_round, valid) for model in models)
    )


def _compact_inputs(measures: int, cardinalities: Sequence[int]) -> str:
    """Build SQL that packs a matrix row into its numeric features followed by a 1-based index per categorical feature."""
    starts = accumulate(cardinalities, initial=measures + 1)
    index_exprs = (
        f"array_position(slice(inputs, {start}, {size}), 1D)"
        for start, size in zip(starts, cardinalities)
    )
    return f"concat(slice(inputs, 1, {measures}), CAST({array(index_exprs)} AS array<double>))"


def _estimate_bin_edges(rows: DataFrame, size: int, measures: int) -> list[np.ndarray]:
    """Estimate bin edges for each numeric feature by sampling the rows with the lowest hashes."""
    max_hash = min(2**63 - 1, 2**65 * _EDGE_SAMPLE_ROWS // size - 2**63)
    numeric_df = project(rows, "draw", measures=f"slice(inputs, 1, {measures})")
    # The unfiltered fallback is only needed when the table is mostly duplicates and too few hashes pass the filter.
    for candidates_df in (
        numeric_df.filter(f"draw <= {literal(max_hash)}"),
        numeric_df,
    ):
        sample = (
            candidates_df.orderBy("draw", "measures").limit(_EDGE_SAMPLE_ROWS).toArrow()
        )
        if len(sample) == min(size, _EDGE_SAMPLE_ROWS):
            break
    return [
        bin_edges(column)
        for column in input_columns(sample["measures"].combine_chunks())
    ]


def _grow(
    spark: SparkSession, blocks: RDD, growths: Sequence[Growth]
) -> list[list[np.ndarray]]:
    """Train and return the trees for each fit.

    Blocks are checkpointed periodically with their log-odds, so that pass duration and recovery time after
    executor loss do not grow with the number of trees. Only the latest checkpoint is retained.
    """
    if blocks.getNumPartitions() == 1:
        return blocks.mapPartitions(partial(grow_in_task, growths)).collect()
    active_fits, n_passes = growths, 0
    with ExitStack() as stack:
        while active_fits := advance_all(
            active_fits, partial(_aggregate_histograms, blocks, growths[0].binning)
        ):
            n_passes += 1
            if n_passes % PASSES_PER_CHECKPOINT == 0:
                with stack.pop_all():
                    checkpoint_dir = stack.enter_context(
                        files.temporary_folder(
                            spark, f"{get_checkpoint_dir(spark)}/churnkeel"
                        )
                    )
                    blocks.map(
                        partial(catch_up, hand_over(active_fits))
                    ).saveAsPickleFile(f"{checkpoint_dir}/blocks", 1)
                blocks = spark.sparkContext.pickleFile(f"{checkpoint_dir}/blocks", 1)
                stack.callback(
                    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
                )
    return [growth.trees for growth in growths]


def _aggregate_histograms(
    blocks: RDD, binning: Binning, requests: Sequence[HistogramRequest]
) -> np.ndarray:
    """Compute the requested histograms in one pass, merging in multiple stages when there are many partitions."""
    sum_partition = partial(sum_histograms, binning.starts, binning.scale, requests)
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _MERGE_FAN_IN)))
    return blocks.mapPartitions(
        lambda partition: [sum_partition(partition)]
    ).treeReduce(np.add, reduce_depth)
