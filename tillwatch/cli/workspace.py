"""Input resolution for CLI commands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.operators import periods, scoring
from tillwatch.operators.models import ModelRegistry, SavedModel
from tillwatch.plans import gating, publishing
from tillwatch.sources import bronze, gold, registry, silver, text_files
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Tables, Work
from tillwatch.validation import ContractError


@dataclass(frozen=True)
class Workspace:
    """Reads each input from the lake, falling back to ``tables`` until a job has written it."""

    lake: Lake
    tables: Tables | None = None

    def lines(self, input_dir: str | None) -> DataFrame:
        """Read raw CSV lines, from ``input_dir`` if given."""
        if input_dir:
            return text_files.read_csv_lines(self.lake.spark, input_dir)
        return self.table("source_lines")

    def line_stream(self, input_dir: str | None) -> DataFrame:
        """Stream raw CSV lines, from ``input_dir`` if given."""
        if input_dir:
            return text_files.stream_csv_lines(self.lake.spark, input_dir)
        return self._offering("source_lines").stream("source_lines", Work.HEAVY)

    def batch(self) -> DataFrame:
        if bronze.has_records(self.lake):
            return bronze.read_batch(self.lake)
        return self.table("bronze_batch")

    def messages(self, input_dir: str | None = None) -> DataFrame:
        """Read broker messages, from the envelope files in ``input_dir`` if given."""
        if input_dir:
            return text_files.read_envelope_files(self.lake.spark, input_dir)
        if self.lake.has(bronze.EVENTS):
            return bronze.read_events(self.lake)
        return self.table("broker_messages")

    def silver(self) -> DataFrame:
        if silver.current_snapshot(self.lake).version:
            return silver.read_transactions(self.lake)
        return self.table("silver_transactions")

    def later_transactions(self) -> DataFrame:
        return periods.evaluation_rows(self.silver())

    def gold(self) -> DataFrame:
        """Read the stored scores in the Gold schema; the result may be empty."""
        if gold.current_release(self.lake).version or not self.offers(
            "published_scores"
        ):
            return gold.read_scores(self.lake)
        return scoring.to_gold_schema(self.table("published_scores"))

    def adopt_silver(self) -> None:
        """Bootstrap Silver from ``tables``, if available, before its first write."""
        if not silver.current_snapshot(self.lake).version and self.offers(
            "silver_transactions"
        ):
            gating.import_transactions(self.lake, self.silver())

    def adopt_gold(self) -> None:
        """Bootstrap Gold from ``tables``, if available, before its first write."""
        if not gold.current_release(self.lake).version and self.offers(
            "published_scores"
        ):
            publishing.import_scores(self.lake, self.gold())

    def registry(self) -> ModelRegistry:
        """Return the union of the model runs in the lake and in ``tables``."""
        lake_registry = registry.from_lake(self.lake)
        if not self.offers("model_runs"):
            return lake_registry
        tables_registry = registry.from_tables(self.tables)
        return ModelRegistry(
            tables_registry.runs.unionByName(lake_registry.runs),
            tables_registry.trees.unionByName(lake_registry.trees),
        )

    def model(self, run_id: str) -> SavedModel:
        return self.registry().open(run_id)

    def offers(self, name: str) -> bool:
        """Return whether the named table exists in ``tables``."""
        return self.tables is not None and self.tables.has(name)

    def table(self, name: str) -> DataFrame:
        return self._offering(name).read(name, Work.HEAVY)

    def _offering(self, name: str) -> Tables:
        if not self.offers(name):
            raise ContractError(f"neither the lake nor --tables has {name}")
        return self.tables
