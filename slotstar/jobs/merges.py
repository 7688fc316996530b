"""Jobs that incrementally upsert yearly batches into a stored table.

Each batch is a full snapshot of one year, not a delta. A run merges the years that are new or have
changed in any way, skips the rest, and writes only the changed rows.
Reprocessing a year never double-counts a row, and merges never delete rows.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, concat_ws, lit, md5, year

from slotstar.functions.numeric import fingerprint
from slotstar.functions.temporal import month_partition_key
from slotstar.operators.joins import null_safe_join
from slotstar.plans import inputs
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import (
    STORE_ORDER_LINES,
    UNI_ACTIVITIES,
    UNI_PROGRAMMES,
    validate_inputs,
)
from slotstar.sources.upserts import UpsertTable
from slotstar.timetable import activities, cohorts
from slotstar.warehouse import store

_EXPORT_LOG_SCHEMA = "export_year string, content string, offered bigint, inserted bigint, matched bigint, table_rows bigint"
_ORDER_LOG_SCHEMA = "year int, content string"


def get_session_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the month-partitioned session table maintained by `cohort_sessions_upsert`."""
    path = f"{output_dir}/sessions"
    return UpsertTable(
        spark,
        path,
        cohorts.SESSION_SCHEMA,
        cohorts.SESSION_KEY,
        month_partition_key("start_ts"),
    )


def get_customer_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the customer dimension table maintained by `store_customer_upsert`."""
    return UpsertTable(
        spark,
        f"{output_dir}/customers",
        store.CUSTOMER_HISTORY_SCHEMA,
        store.CUSTOMER.attributes,
    )


def _find_pending_years(
    output: OutputFolder,
    log: UpsertTable,
    df: DataFrame,
    year_col: str,
    content_hash: Column,
) -> DataFrame:
    """Return the years that are missing from the merge log or logged with a different `content_hash`."""
    year_hashes = df.groupBy(year_col).agg(content_hash.alias("content"))
    return output.stage(
        "pending", null_safe_join(year_hashes, log.read(), year_hashes.columns, "anti")
    )


def _iter_pending_batches(
    pending_years: DataFrame, log: UpsertTable
) -> Iterator[tuple[str, Row]]:
    """Yield a batch ID and row for each pending year, in ascending order with nulls last.

    The batch ID includes the log version, so a merge that an interrupted run failed to log is
    recognised on retry, while a year that reverts to earlier content is merged again.
    """
    for entry in pending_years.orderBy(
        asc_nulls_last(pending_years.columns[0])
    ).toLocalIterator():
        yield f"{log.version} {entry}", entry


def _count_inserted(table: UpsertTable, versions: range) -> int:
    """Count the sessions inserted in `versions` from the `is_new` flag alone, without merging their deltas."""
    return (
        table.changes(versions, "is_new boolean").filter("is_new").count()
        if versions
        else 0
    )


def cohort_sessions_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the yearly exports into the `sessions` table one at a time and return the `merge_log`.

    A change to the programme lookup marks every export as changed, which refreshes the stored names.
    """
    validate_inputs(spark, input_dir, UNI_ACTIVITIES, UNI_PROGRAMMES)
    output = OutputFolder(spark, output_dir)
    table = get_session_table(spark, output.root)
    log = UpsertTable(
        spark, output.path("merge_log"), _EXPORT_LOG_SCHEMA, ["export_year"]
    )
    raw_activities = UNI_ACTIVITIES.read(spark, input_dir)
    programmes = UNI_PROGRAMMES.read(spark, input_dir)
    content_hash = concat_ws(
        " ",
        fingerprint(raw_activities),
        lit(programmes.agg(fingerprint(programmes)).first()[0]),
    )
    pending_years = _find_pending_years(
        output, log, raw_activities, "export_year", content_hash
    )

    # Clean all pending exports independently in one pass. Each merge then reads only its export's partition.
    parsed = activities.parse_activities(
        raw_activities.join(pending_years, "export_year", "semi")
    )
    cleaned = cohorts.session_table(parsed, programmes, "export_year")
    staged = output.stage(
        "exports",
        cleaned.withColumn("export", md5("export_year")).drop("export_year"),
        ["export"],
    )

    total_rows = None
    for batch_id, entry in _iter_pending_batches(pending_years, log):
        sessions = staged.filter(
            staged["export"] == md5(lit(entry["export_year"]))
        ).drop("export")
        existing_sessions = table.read(matching=sessions.select(*cohorts.SESSION_KEY))
        version = table.upsert(
            batch_id, cohorts.detect_session_changes(existing_sessions, sessions)
        )
        source_count = sessions.count()
        inserted_count = _count_inserted(table, range(version, version + 1))
        total_rows = inserted_count + (
            _count_inserted(table, range(1, version))
            if total_rows is None
            else total_rows
        )
        counts = (
            source_count,
            inserted_count,
            source_count - inserted_count,
            total_rows,
        )
        log.upsert(
            batch_id, inline_table(spark, [(*entry, *counts)], _EXPORT_LOG_SCHEMA)
        )
    return log.read().drop("content")


def store_customer_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert `customers` from each year's orders, then from undated orders, and return the table. IDs are stable."""
    validate_inputs(spark, input_dir, STORE_ORDER_LINES)
    output = OutputFolder(spark, output_dir)
    table = get_customer_table(spark, output.root)
    log = UpsertTable(spark, output.path("merge_log"), _ORDER_LOG_SCHEMA, ["year"])
    order_lines = inputs.store_lines(spark, input_dir).withColumn(
        "year", year("order_date")
    )
    staged = output.stage(
        "years", store.aggregate_customer_activity(order_lines, "year"), ["year"]
    )

    for batch_id, entry in _iter_pending_batches(
        _find_pending_years(output, log, staged, "year", fingerprint(staged)), log
    ):
        activity = staged.filter(staged["year"].eqNullSafe(entry["year"])).drop("year")
        table.upsert(
            batch_id,
            store.build_customer_upserts(
                table.read(), activity, str(entry["year"] or "undated")
            ),
        )
        log.upsert(batch_id, inline_table(spark, [entry], _ORDER_LOG_SCHEMA))
    return table.read().drop("periods")
