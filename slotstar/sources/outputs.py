"""Write and read the tables in a job's output folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotstar.session import map_concurrently, scratch_path
from slotstar.sources import filesystem

STAGING_DIR = "_staging"

# Reader and writer options per format. The CSV options preserve surrounding whitespace, quotes and line breaks,
# and distinguish empty strings from nulls.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class LoadError(RuntimeError):
    """Raised when the data read back after a load does not match the expected data."""


class OutputFolder:
    """An output location with one subfolder per table. Defaults to a new folder in the session's shared scratch space."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, file_format: str = "parquet"
    ):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {', '.join(_FORMAT_OPTIONS)}."
            )
        self.spark = spark
        self.root = str(path or scratch_path(spark)).rstrip("/")
        self._format = file_format

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_names(self) -> list[str]:
        return filesystem.list_subfolders(self.spark, self.root)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a saved table. Pass `schema` to skip schema inference."""
        return self.spark.read.load(
            self.path(name), self._format, schema, **_FORMAT_OPTIONS[self._format]
        )

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, including any partial output from an interrupted run, and read it back.

        The returned DataFrame scans the saved files, so downstream steps do not recompute the upstream
        lineage and the result survives executor loss.
        """
        writer = (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_by)
        )
        writer.save(self.path(name), self._format, **_FORMAT_OPTIONS[self._format])
        saved_df = self.read(name, rows.schema)
        # Restore the column order, since Spark puts partition columns last.
        return saved_df.select(*rows.columns) if partition_by else saved_df

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save a staging table to a fixed path that the next run overwrites."""
        return self.save(f"{STAGING_DIR}/{name}", rows, partition_by)

    def save_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Save independent tables concurrently."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.save(name, tables[name], partition_by), tables
        )
        return dict(zip(tables, saved_dfs))
