"""Model registry that validates saved classifier runs and loads their models."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from tillwatch.functions.json_text import parse_json_object
from tillwatch.kernels.leaves import MarginPredictor
from tillwatch.kernels.shapley import ShapleyExplainer
from tillwatch.operators.inference import Kernel, build_kernel_columns
from tillwatch.schemas import FEATURES
from tillwatch.validation import ContractError

LOADABLE = "ok"

# About 800 full trees of depth 6; their lookup tables stay below 100 MB in the worst case.
MAX_BROADCAST_NODES = 100_000


@dataclass
class SavedModel:
    """The boosted trees of one validated run, loaded lazily and cached."""

    run_id: str
    model_version: str
    base_margin: float
    trees: DataFrame
    node_count: int
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @cached_property
    def margin_parts(self) -> list[Column]:
        """Array columns whose element-wise sum is ``[sum of the leaf values]``."""
        return self.staged_margin_parts([math.inf])

    @cached_property
    def contribution_parts(self) -> list[Column]:
        """Array columns that sum to ``[Shapley value of each feature..., expected leaf sum]``."""
        return self._parts(lambda trees: ShapleyExplainer(trees, len(FEATURES)))

    def staged_margin_parts(self, rounds: Sequence[float]) -> list[Column]:
        """Return array columns that sum to the leaf totals after each of the boosting ``rounds``."""
        return self._parts(lambda trees: MarginPredictor(trees, len(FEATURES), rounds))

    def _parts(self, build_kernel: Callable[[pa.Table], Kernel]) -> list[Column]:
        trees = self.trees.withColumn("nodes", F.size("left_children")).drop(
            "run_id", "gains"
        )
        return build_kernel_columns(
            trees, self.node_count, self.max_broadcast_nodes, build_kernel
        )


@dataclass(frozen=True)
class ModelRegistry:
    """A registry backed by a table of runs and a table of their trees."""

    runs: DataFrame
    trees: DataFrame

    def statuses(self) -> DataFrame:
        """Return each run's tree count and status: ``ok`` or its first validation failure."""
        return self._inspected().select(
            "run_id", "model_version", "tree_count", "status"
        )

    def open(self, run_id: str) -> SavedModel:
        """Load the model for ``run_id``, never falling back to another run."""
        matches = self._inspected().filter(F.col("run_id") == run_id).collect()
        if len(matches) != 1:
            raise ContractError(
                f"the registry lists model run {run_id} {len(matches)} times"
            )
        if matches[0].status != LOADABLE:
            raise ContractError(
                f"model run {run_id} cannot be loaded: {matches[0].status}"
            )
        return self._model(matches[0])

    def loadable(self) -> list[SavedModel]:
        """Return the models of all runs with status ``ok``, oldest first."""
        runs = self._inspected().filter(F.col("status") == LOADABLE).collect()
        return [self._model(run) for run in sorted(runs)]

    def _model(self, run: Row) -> SavedModel:
        trees = self.trees.filter(F.col("run_id") == run.run_id)
        return SavedModel(
            run.run_id, run.model_version, run.base_margin, trees, run.node_count
        )

    def _inspected(self) -> DataFrame:
        sizes_df = self.trees.groupBy("run_id").agg(
            F.count("*").alias("tree_count"),
            F.sum(F.size("left_children")).alias("node_count"),
        )
        # Variants preserve JSON types, so a number or string is never coerced to an id or a list.
        manifest_schema = (
            StructType().add("run_id", VariantType()).add("features", VariantType())
        )
        expected_run_id = F.to_json(F.col("run_id").cast("variant"))
        expected_features = json.dumps(FEATURES, separators=(",", ":"))
        status = (
            F.when(F.col("declared").isNull(), "missing_manifest")
            .when(F.col("tree_count").isNull(), "missing_model")
            .when(
                ~F.to_json("declared.run_id").eqNullSafe(expected_run_id),
                "run_id_mismatch",
            )
            .when(
                ~F.to_json("declared.features").eqNullSafe(expected_features),
                "feature_contract_mismatch",
            )
            .when(
                F.col("model_features") != F.lit(list(FEATURES)),
                "model_features_mismatch",
            )
            .otherwise(LOADABLE)
        )
        return (
            self.runs.withColumn(
                "declared", parse_json_object(F.col("manifest"), manifest_schema)
            )
            .join(sizes_df, "run_id", "left")
            .select(
                "run_id",
                "model_version",
                "base_margin",
                F.coalesce("tree_count", F.lit(0)).alias("tree_count"),
                "node_count",
                status.alias("status"),
            )
        )
