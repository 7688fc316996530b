"""Streaming aggregation of retail orders from order lines and returns that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from slotstar.functions.numeric import sum_or_zero
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import STORE_ORDER_LINES, STORE_RETURNS
from slotstar.sources.upserts import UpsertTable
from slotstar.streaming.runner import (
    DEFAULT_MICRO_BATCH_CONFIG,
    MicroBatchConfig,
    process_available_batches,
    read_stream,
    store_updates,
)
from slotstar.warehouse import store


def stream_store_returns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_config: MicroBatchConfig = DEFAULT_MICRO_BATCH_CONFIG,
) -> DataFrame:
    """Update and return the `orders` table: line count, late line count, sales and return status per order.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this keeps one state
    row per order regardless of its line count, and neither side waits for the other.
    """
    output = OutputFolder(spark, output_dir)
    order_lines = store.clean_lines(
        read_stream(STORE_ORDER_LINES, input_dir, output, batch_config)
    )
    events = order_lines.unionByName(
        read_stream(STORE_RETURNS, input_dir, output, batch_config),
        allowMissingColumns=True,
    )
    orders = events.groupBy("order_id").agg(
        count("row_id").alias("lines"),
        count_if(events["late"] == store.LATE).alias("late_lines"),
        sum_or_zero("sales_amount").alias("sales_amount"),
        coalesce(F.min("status"), lit(store.NOT_RETURNED)).alias("return_status"),
    )

    table = UpsertTable(spark, output.path("orders"), orders.schema, ["order_id"])
    process_available_batches(orders, output, partial(store_updates, table))
    return table.read()
