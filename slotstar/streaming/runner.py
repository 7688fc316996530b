"""Helpers to read input tables as streams and run queries until all available data is processed."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slotstar.functions.numeric import fingerprint
from slotstar.session import settings
from slotstar.sources import filesystem
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import Table
from slotstar.sources.upserts import UpsertTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch sizing: about 1/`batches` of a table, capped at `max_batch_bytes` or one file if that is larger."""

    batches: int = 3
    max_batch_bytes: int = 64 * 2**30

    def __post_init__(self) -> None:
        if self.batches < 1:
            raise ValueError("A stream needs at least one batch.")


DEFAULT_MICRO_BATCH_CONFIG = MicroBatchConfig()


def _land_new_rows(
    table: Table, input_dir: str, output: OutputFolder, num_batches: int
) -> str:
    """Copy a single-file table's new rows to a landing directory, since a file stream only picks up new files."""
    spark = output.spark
    landing_dir = output.path(f"landing/{table.name}")
    load_dirs = (
        f"{landing_dir}/{name}"
        for name in filesystem.list_subfolders(spark, landing_dir)
    )
    committed_dirs = [
        load_dir for load_dir in load_dirs if filesystem.is_committed(spark, load_dir)
    ]
    df = table.read(spark, input_dir)
    if committed_dirs:
        landed_df = spark.read.schema(table.schema).parquet(*committed_dirs)
        if (
            df.agg(fingerprint(df)).first()
            == landed_df.agg(fingerprint(landed_df)).first()
        ):
            return landing_dir
        if not landed_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"Rows of {table.name} changed after they were streamed; start in a new output folder."
            )
        df = df.exceptAll(landed_df)

    load_dir = f"{landing_dir}/{len(committed_dirs) + 1:06d}"
    rows_per_file = math.ceil(
        df.count() / (num_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
        load_dir
    )
    filesystem.commit(spark, load_dir)
    return landing_dir


def read_stream(
    table: Table,
    input_dir: str,
    output: OutputFolder,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> DataFrame:
    """Stream a table with its declared schema. The next run picks up new files, or new rows in a single-file table."""
    spark = output.spark
    source_path = table.path(input_dir)
    table.check(spark, input_dir)
    reader = spark.readStream.schema(table.schema)
    if not filesystem.is_folder(spark, source_path):
        source_path = _land_new_rows(table, input_dir, output, batch_config.batches)
        reader = reader.option("recursiveFileLookup", True)
    # Whole files rarely fill a batch exactly, so add headroom to avoid a small trailing batch.
    target_batch_bytes = math.ceil(
        filesystem.get_size_bytes(spark, source_path) / (batch_config.batches - 0.5)
    )
    return reader.option(
        "maxBytesPerTrigger",
        min(max(target_batch_bytes, 1), batch_config.max_batch_bytes),
    ).parquet(source_path)


def process_available_batches(
    updates: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call `process_batch` with the updated aggregate rows and the name of each available micro-batch.

    On restart, Spark replays the unfinished batch with the same rows and name, so applying each
    named batch only once gives exactly-once results. State can outgrow the heap, so it is stored
    in RocksDB unless the session configures another state store provider.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(
            lambda rows, batch_id: process_batch(rows, f"micro-batch {batch_id}")
        )
        .option("checkpointLocation", output.path("progress"))
        .trigger(availableNow=True)
    )
    with settings(
        output.spark,
        {
            _STATE_STORE_SETTING: output.spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
            )
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_updates(table: UpsertTable, rows: DataFrame, batch: str) -> int:
    """Upsert a micro-batch and return its version in the table.

    Spark commits a batch's state only when its rows are consumed, so a replayed batch that was
    already upserted is still written to the noop sink.
    """
    if table.version_of(batch):
        rows.write.format("noop").mode("append").save()
    return table.upsert(batch, rows)
