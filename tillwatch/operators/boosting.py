"""Train the gradient-boosted fraud classifier and export it as a table of trees.

Rows are binned once and stay on the executors as columnar blocks. For each tree level, one
shuffle-free job builds histograms by node, feature and bin, from which the splits are chosen.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.numbers import is_missing
from tillwatch.kernels.draws import sample_row_indices
from tillwatch.kernels.growth import TreeSettings, grow_tree
from tillwatch.kernels.histograms import (
    iter_blocks,
    compute_bin_thresholds,
    sample_block,
    with_tree,
)
from tillwatch.operators.features import with_features
from tillwatch.operators.models import SavedModel
from tillwatch.operators.sampling import DEFAULT_SEED
from tillwatch.operators.scoring import with_probability
from tillwatch.session import local_table, materialize
from tillwatch.validation import with_row_check

# Thresholds are midpoints between values, so infinities are clipped to this limit. Missing values
# are replaced with its negative, which is equivalent to sending them left at every split.
_VALUE_LIMIT = 1e300

_MIN_ROWS_PER_SHARD = 10_000
_MAX_ROWS_PER_SHARD = 2_000_000
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BLOCK = 65_536
_BINNING_SAMPLE_ROWS = 10_000
_TASKS_PER_MERGE = 64
_TREES_PER_CACHE = 4
_TREES_PER_CHECKPOINT = 20
_GC_FREEZE_THRESHOLD = 20_000


@dataclass(frozen=True)
class BoostingParameters:
    """Classifier hyperparameters. The defaults match the production model."""

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_rows_per_leaf: int = 20
    max_bins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.row_share, self.feature_share)
        if not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                "the learning rate and the shares must be above 0 and at most 1"
            )
        if (
            self.trees < 1
            or self.max_depth < 0
            or self.min_rows_per_leaf < 1
            or self.max_bins < 2
        ):
            raise ValueError(
                "a model needs at least 1 tree of depth 0, 1 row per leaf and 2 bins"
            )


@dataclass(frozen=True)
class FittedModel:
    """An unsaved model, with one list of tree nodes per boosting round."""

    trees: list[list[dict]]


def fit_classifier(
    history: DataFrame,
    fraud_count: int,
    non_fraud_count: int,
    parameters: BoostingParameters,
    core_fraction: float = 1.0,
) -> FittedModel:
    """Fit boosted trees with logistic loss on all of ``history``, given its class counts.

    Fraud is rare, so fraud rows are weighted by ``non_fraud_count / fraud_count`` to balance the
    classes.

    Sampling runs per shard, so rows are partitioned and sorted by event id. The samples then
    depend only on the data and the seed, not on the file layout or the cluster.

    For concurrent fits, ``core_fraction`` is the fraction of cluster cores to plan tasks for.
    """
    row_count = fraud_count + non_fraud_count
    partitioned_df = (
        history.select("event_id", "is_fraud", *schemas.FEATURE_INPUTS)
        .repartition(_get_shard_count(row_count), "event_id")
        .sortWithinPartitions("event_id")
    )
    label = F.col("is_fraud")
    is_fraud = with_row_check(
        label == 1, label.isNotNull() & label.isin(0, 1), "a label is not 0 or 1"
    )
    train_df = materialize(
        with_features(partitioned_df).select(
            *map(_clip_feature, schemas.FEATURES), is_fraud.alias("is_fraud")
        )
    )
    settings = TreeSettings(
        _compute_bin_edges(
            train_df, row_count, non_fraud_count / fraud_count, parameters
        ),
        non_fraud_count / fraud_count,
        parameters.max_depth,
        parameters.learning_rate,
        parameters.feature_share,
        parameters.min_rows_per_leaf,
        parameters.seed,
    )
    core_count = history.sparkSession.sparkContext.defaultParallelism
    task_count = _get_task_count(row_count, max(round(core_count * core_fraction), 1))
    blocks = _build_binned_blocks(train_df, settings.cuts, parameters, task_count)
    if task_count == 1:
        return FittedModel(_boost_in_single_task(blocks, settings, parameters.trees))
    return FittedModel(_boost_across_tasks(blocks, settings, parameters.trees))


def predict(model: FittedModel, transactions: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to ``transactions`` using an unsaved model."""
    trees_df = export_trees(transactions.sparkSession, model, "unsaved")
    scorer = SavedModel("unsaved", "unsaved", 0.0, trees_df, sum(map(len, model.trees)))
    scored_df = with_probability(with_features(transactions), scorer)
    return scored_df.select(*transactions.columns, "fraud_probability")


def export_trees(spark: SparkSession, model: FittedModel, run_id: str) -> DataFrame:
    """Return the trees of ``model`` as a DataFrame with the ``model_trees`` schema.

    This lets trained and imported runs share the same registry, scorer and explainer.
    """
    tree_rows = [
        {"tree_id": boost_round, "run_id": run_id, "boost_round": boost_round}
        | {name: [node[name] for node in nodes] for name in nodes[0]}
        for boost_round, nodes in enumerate(model.trees, 1)
    ]
    return local_table(spark, tree_rows, schemas.MODEL_TREES)


def _get_shard_count(row_count: int) -> int:
    return math.ceil(
        max(math.sqrt(row_count / _MIN_ROWS_PER_SHARD), row_count / _MAX_ROWS_PER_SHARD)
    )


def _get_task_count(row_count: int, core_count: int) -> int:
    """Choose a task count that runs in as few full waves as possible; each tree level is a job."""
    waves = math.ceil(row_count / (core_count * _MAX_ROWS_PER_TASK))
    return min(math.ceil(row_count / _MIN_ROWS_PER_TASK), max(waves * core_count, 2))


def _clip_feature(name: str) -> Column:
    value = F.col(name).cast("double")
    clipped = F.greatest(F.least(value, F.lit(_VALUE_LIMIT)), F.lit(-_VALUE_LIMIT))
    return F.when(is_missing(value), -_VALUE_LIMIT).otherwise(clipped).alias(name)


def _compute_bin_edges(
    train_df: DataFrame,
    row_count: int,
    fraud_weight: float,
    parameters: BoostingParameters,
) -> list[np.ndarray]:
    """Compute each feature's bin edges from the weighted quantiles of a bounded sample."""
    bin_count = min(parameters.max_bins, row_count)
    seed = parameters.seed
    fraction = min(max(bin_count * bin_count, _BINNING_SAMPLE_ROWS) / row_count, 1.0)

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_indices = sample_row_indices(
            seed, TaskContext.get().partitionId(), fraction
        )
        row_index, offset = next(row_indices), 0
        for batch in batches:
            mask = np.zeros(len(batch), bool)
            while row_index < offset + len(batch):
                mask[row_index - offset] = True
                row_index = next(row_indices)
            offset += len(batch)
            yield batch.filter(mask)

    sample = train_df.mapInArrow(sample_batches, train_df.schema).toArrow()
    weights = np.where(sample["is_fraud"].to_numpy(), fraud_weight, 1.0)
    total_weight = train_df.agg(
        F.sum(F.when(F.col("is_fraud"), fraud_weight).otherwise(1.0))
    ).first()[0]
    return [
        compute_bin_thresholds(
            sample[n].to_numpy(), weights, fraction * total_weight, bin_count
        )
        for n in schemas.FEATURES
    ]


def _build_binned_blocks(
    train_df: DataFrame,
    bin_edges: list,
    parameters: BoostingParameters,
    task_count: int,
) -> RDD:
    """Bin the rows into blocks, spread evenly over ``task_count`` partitions in a fixed order."""
    block_size = _ROWS_PER_BLOCK

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(
            iter_blocks(batches, bin_edges, block_size)
        ):
            row = {
                "shard": shard_id,
                "place": block_index,
                "block": pickle.dumps(block),
            }
            yield pa.RecordBatch.from_pylist([row])

    subsample_flags = [
        (F.rand(parameters.seed + tree_id) < parameters.row_share).alias(
            f"in_tree_{tree_id}"
        )
        for tree_id in range(1, parameters.trees + 1)
    ]
    blocks_df = (
        train_df.select("*", *subsample_flags)
        .mapInArrow(serialize_blocks, "shard bigint, place bigint, block binary")
        .withColumn(
            "turn", F.col("place") * train_df.rdd.getNumPartitions() + F.col("shard")
        )
        .repartitionById(task_count, F.pmod("turn", task_count).cast("int"))
        .sortWithinPartitions("turn")
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _boost_across_tasks(
    blocks: RDD, settings: TreeSettings, count: int
) -> list[list[dict]]:
    """Run ``count`` distributed boosting rounds.

    Each round's blocks derive from the previous round's, so periodic checkpoints truncate the
    lineage. Persisting blocks costs more than reapplying a tree, so it happens only every few rounds.
    """
    reduce_depth = math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_MERGE))
    sc = blocks.context
    trees = []
    cached_rdds = []
    checkpointed_rdds = []

    def sample_partition(partition: Iterable[tuple], is_first: bool) -> Iterator[tuple]:
        # Workers run GC after each task. Scanning loaded modules would take longer than the task.
        if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
            gc.freeze()
        return (sample_block(block, is_first) for block in partition)

    def sum_over_blocks(samples: RDD, func: Callable) -> np.ndarray:
        return samples.map(func).treeReduce(np.add, reduce_depth)

    def delete_oldest_checkpoint() -> None:
        if checkpoint_file := checkpointed_rdds.pop(0).getCheckpointFile():
            path = sc._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)

    try:
        for tree_index in range(count):
            should_checkpoint = tree_index % _TREES_PER_CHECKPOINT == 0
            if should_checkpoint or tree_index % _TREES_PER_CACHE == 0:
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if should_checkpoint:
                blocks.checkpoint()
                checkpointed_rdds.append(blocks)
            samples = blocks.mapPartitions(
                partial(sample_partition, is_first=tree_index == 0)
            )
            cached_rdds.append(samples.persist(StorageLevel.MEMORY_AND_DISK))
            splits, steps, nodes = grow_tree(
                partial(sum_over_blocks, samples), settings, tree_index
            )
            trees.append(nodes)
            cached_rdds.pop().unpersist()
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if len(checkpointed_rdds) > 1:
                delete_oldest_checkpoint()
            blocks = blocks.map(partial(with_tree, splits=splits, steps=steps))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        while checkpointed_rdds:
            delete_oldest_checkpoint()
    return trees


def _boost_in_single_task(
    blocks: RDD, settings: TreeSettings, count: int
) -> list[list[dict]]:
    """Run all boosting rounds in one task, for data too small to need cross-task aggregation."""

    def sum_over_blocks(samples: list[tuple], func: Callable) -> np.ndarray:
        return reduce(np.add, map(func, samples))

    def boost_partition(partition: Iterable[tuple]) -> Iterator[list[dict]]:
        partition = list(partition)
        for tree_index in range(count):
            samples = [sample_block(block, tree_index == 0) for block in partition]
            splits, steps, nodes = grow_tree(
                partial(sum_over_blocks, samples), settings, tree_index
            )
            partition = [with_tree(block, splits, steps) for block in partition]
            yield nodes

    return blocks.mapPartitions(boost_partition).collect()
