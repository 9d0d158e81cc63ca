"""A set of model runs used as input to the staging, silver and fact operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import capex
from wattledger.operators.partitioning import repartition_by_key
from wattledger.operators.parts import Part, plan_scans
from wattledger.operators.runs import get_distinct_runs
from wattledger.operators.selection import Selection
from wattledger.sources.tables import InputTables
from wattledger.technologies import PLANT_KEYS

FACT_LINEAGE = ("run_label", "run_type", "pushed_at")
STAGING_LINEAGE = (*FACT_LINEAGE, "snapshot_id", "model_name")


class Portfolio:
    """The raw tables of any number of projects and scenarios.

    Operators request the workbook parts they need, and only those rows are read and shuffled.

    Args:
        raw: Raw tables by name. Only the tables an operator reads are required.
        only: Optional selection of run ids to filter to.
        lineage: Run attributes to include in every result, such as ``FACT_LINEAGE``. They are joined to
            plants before the expansion into months, which avoids joining any monthly table.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        only: Selection | None = None,
        lineage: Sequence[str] = (),
    ) -> None:
        self.raw = raw
        self.only = only
        self.lineage = tuple(lineage)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, lineage: Sequence[str] = ()
    ) -> Portfolio:
        """Load all runs from the raw tables at ``location``."""
        return cls(InputTables(spark, location), lineage=lineage)

    def runs(self, *attributes: str) -> DataFrame:
        """Return one row per run in ``raw_inputs``."""
        return self.summary_of(
            "raw_inputs", lambda df: get_distinct_runs(df, *attributes)
        )

    def plants(self, *parts: Part) -> DataFrame:
        """Return one row per plant with the columns of all parts, covering at least the plants with the first part."""
        part_dfs = [
            self.summary_of(table, aggregate) for table, aggregate in plan_scans(parts)
        ]
        # The inputs are already partitioned by plant, so a broadcast would use driver memory without avoiding a shuffle.
        plants = reduce(
            lambda acc, df: acc.join(df.hint("merge"), PLANT_KEYS, "left"), part_dfs
        )
        return self.stamp(
            plants, parts[0].rows if parts[0].table == "raw_inputs" else "true"
        )

    def deal(self, plants: DataFrame) -> DataFrame:
        """Repartition plants by run across all cores before they are expanded into months."""
        return repartition_by_key(plants, "run_id")

    def capex_spend(self) -> DataFrame:
        """Return capital spend per plant and month."""
        return self.summary_of("raw_capex", capex.monthly_spend)

    def shared(self, name: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a small intermediate table used by several results. The base class rebuilds it on every call."""
        return build()

    def summary_of(
        self, table: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-run aggregation to a raw table's selected runs, without shuffling raw rows just to filter them."""
        if self.only is None:
            return aggregate(self.raw[table])
        return self.only.finish(aggregate(self.only.narrow(self.raw[table])))

    def stamp(self, df: DataFrame, input_filter: str = "true") -> DataFrame:
        """Add the lineage columns. ``input_filter`` limits the input rows scanned and must match rows in every run."""
        if not self.lineage:
            return df
        runs = self.summary_of(
            "raw_inputs",
            lambda raw: get_distinct_runs(raw.filter(input_filter), *self.lineage),
        )
        return df.join(runs, "run_id")

    def result(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the given columns or expressions, followed by the lineage columns."""
        return df.selectExpr(
            *columns, *[name for name in self.lineage if name not in columns]
        )
