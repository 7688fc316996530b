"""Incremental refresh of the stored retail star schema, without rewriting existing data.

A refresh writes only each table's new rows and tombstones (the keys of superseded fact rows) to a single
folder, then commits that folder. An interrupted refresh therefore leaves the star schema unchanged. Refresh
folders are nested in the base fact table's folder, so a full reload discards them. Assumes a single writer.

    <star>/fact/_refreshes/<number>/<table>/
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotstar.operators.joins import null_safe_join
from slotstar.operators.star import FACT
from slotstar.session import pin
from slotstar.sources import filesystem
from slotstar.sources.outputs import OutputFolder
from slotstar.warehouse import store

# Returns are stored separately because the fact table cannot distinguish no return from a return with a null status.
RETURNS_LEDGER = "_ledger/returns"

_RETIRED = "retired"
_FACT_KEY = ["order_id", "row_id"]


def split_conflicts(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate lines, then split them into those with a unique `row_id` and those with a conflicting one."""
    lines = pin(batch.distinct())
    conflicting_ids = (
        lines.groupBy("row_id").count().filter("count > 1").select("row_id")
    )
    return null_safe_join(lines, conflicting_ids, ["row_id"], "anti"), null_safe_join(
        lines, conflicting_ids, ["row_id"], "semi"
    )


class StoredStar:
    """The retail star schema stored in a folder: the base load plus all committed refreshes."""

    def __init__(self, folder: OutputFolder):
        self._folder = folder
        self._spark = folder.spark
        self._area = folder.path(f"{FACT}/_refreshes")
        refresh_paths = (
            f"{self._area}/{name}"
            for name in filesystem.list_subfolders(self._spark, self._area)
        )
        self._refreshes = [
            path for path in refresh_paths if filesystem.is_committed(self._spark, path)
        ]

    def _with_additions(self, name: str, base: DataFrame) -> DataFrame:
        paths = [f"{refresh}/{name}" for refresh in self._refreshes]
        return (
            base.unionByName(self._spark.read.schema(base.schema).parquet(*paths))
            if paths
            else base
        )

    def _current(self, name: str) -> DataFrame:
        return self._with_additions(name, self._folder.read(name))

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            dimension.name: self._current(dimension.name)
            for dimension in store.STAR.dimensions
        }

    def fact(self) -> DataFrame:
        """Return the base and incremental fact rows, excluding those tombstoned by a later refresh."""
        facts = self._with_additions(
            FACT, self._folder.read(FACT).withColumn("refresh_no", lit(0))
        )
        tombstones = self._with_additions(
            _RETIRED, facts.select(*_FACT_KEY, "refresh_no").limit(0)
        )
        latest_tombstones = tombstones.groupBy(*_FACT_KEY).agg(
            F.max("refresh_no").alias("retired_by")
        )
        current_facts = null_safe_join(facts, latest_tombstones, _FACT_KEY).filter(
            "refresh_no >= coalesce(retired_by, 0)"
        )
        return current_facts.drop("refresh_no", "retired_by")

    def _commit(self, changes: Mapping[str, DataFrame]) -> None:
        refresh_no = len(self._refreshes) + 1
        refresh_folder = OutputFolder(self._spark, f"{self._area}/{refresh_no:06d}")
        saved = refresh_folder.save_all(
            {
                name: df.withColumn("refresh_no", lit(refresh_no))
                for name, df in changes.items()
            }
        )
        if not all(df.isEmpty() for df in saved.values()):
            filesystem.commit(self._spark, refresh_folder.root)
            self._refreshes.append(refresh_folder.root)

    def apply(self, lines: DataFrame, returns: DataFrame) -> None:
        """Upsert cleaned `lines` by their unique `row_id`, and merge `returns` into the returns ledger.

        Fact rows are rebuilt for all affected orders, including orders that lose a line, and only the
        differences are written. Dimension rows are never deleted and keep their surrogate keys.
        """
        fact = self.fact()
        dimensions = self.dimensions()
        star = store.STAR
        replaced_facts = fact.join(lines, "row_id", "semi")
        order_ids = reduce(
            DataFrame.union,
            (df.select("order_id") for df in (lines, returns, replaced_facts)),
        )
        affected_orders = pin(order_ids.distinct())
        old_facts = pin(null_safe_join(fact, affected_orders, ["order_id"], "semi"))
        old_returns = null_safe_join(
            self._current(RETURNS_LEDGER), affected_orders, ["order_id"], "semi"
        )
        merged_returns = pin(
            store.deduplicate_returns(
                old_returns.unionByName(returns.select("order_id", "status"))
            )
        )

        line_columns = [
            name
            for name in star.source_columns
            if name not in store.RETURN_STATUS.attributes
        ]
        retained_lines = star.flatten(
            {
                FACT: old_facts.filter("row_id IS NOT NULL").join(
                    lines, "row_id", "anti"
                ),
                **dimensions,
            }
        )
        merged_lines = pin(
            retained_lines.select(*line_columns).unionByName(
                lines.select(*line_columns)
            )
        )
        rows = pin(
            store.with_return_status(
                store.build_fact_rows(
                    merged_lines,
                    store.find_unmatched_returns(merged_lines, merged_returns),
                ),
                merged_returns,
            )
        )

        dimension_inserts = star.extend_dimensions(rows, dimensions)
        new_facts = pin(
            star.build_fact(
                rows,
                {
                    name: df.unionByName(dimension_inserts[name])
                    for name, df in dimensions.items()
                },
            )
        )
        changes = {
            FACT: new_facts.subtract(old_facts),
            _RETIRED: old_facts.subtract(new_facts).select(*_FACT_KEY),
        }
        self._commit(
            {
                **changes,
                RETURNS_LEDGER: merged_returns.subtract(old_returns),
                **dimension_inserts,
            }
        )
