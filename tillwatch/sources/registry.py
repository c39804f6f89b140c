"""Model registry storage, backed by two input tables or a lake's ``models`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch import schemas
from tillwatch.operators.anomalies import TREE_SCHEMA, IsolationForest
from tillwatch.operators.models import ModelRegistry
from tillwatch.sources import versions
from tillwatch.sources.lake import Lake, partition_path
from tillwatch.sources.tables import Tables
from tillwatch.validation import ContractError

RUNS = "models/runs"
TREES = "models/trees"
ARTIFACTS = "models/artifacts"
FOREST = "models/isolation_forest"


def from_tables(tables: Tables) -> ModelRegistry:
    """Load the registry from the ``model_runs`` and ``model_trees`` input tables."""
    return ModelRegistry(tables.read("model_runs"), tables.read("model_trees"))


def from_lake(lake: Lake) -> ModelRegistry:
    """Load the registry from the training runs saved in the lake."""
    return ModelRegistry(
        lake.read(RUNS, schemas.MODEL_RUNS), lake.read(TREES, schemas.MODEL_TREES)
    )


def artifact_table(run_id: str, name: str) -> str:
    """Return the lake table name for a run artifact, such as its manifest or predictions."""
    return f"{partition_path(ARTIFACTS, run_id=run_id)}/{name}"


def require_new_run(lake: Lake, run_id: str) -> None:
    """Raise if the run already exists in the lake, since saved runs are immutable."""
    if lake.has(partition_path(RUNS, run_id=run_id)):
        raise ContractError(f"model run {run_id} exists already")


def register(lake: Lake, run_id: str, run_df: DataFrame, trees: DataFrame) -> None:
    """Register a run, writing its trees first so that only complete runs are listed."""
    require_new_run(lake, run_id)
    lake.replace(partition_path(TREES, run_id=run_id), trees.drop("run_id"))
    lake.replace(partition_path(RUNS, run_id=run_id), run_df.drop("run_id"))


def save_forest(lake: Lake, forest: IsolationForest) -> None:
    """Save ``forest`` as the lake's current anomaly detector."""
    metadata = {"size": forest.size, "rows_per_tree": forest.rows_per_tree}
    versions.replace_table(lake, FOREST, forest.trees, **metadata)


def load_forest(lake: Lake) -> IsolationForest:
    """Load the most recently saved isolation forest."""
    manifest = versions.read_latest(lake, FOREST)
    if manifest is None:
        raise ContractError("the lake has no saved isolation forest")
    trees_df = lake.read_folders(FOREST, manifest["folders"], TREE_SCHEMA).drop(
        "write_id"
    )
    return IsolationForest(trees_df, manifest["size"], manifest["rows_per_tree"])
