"""Test that upserts and streams match batch results despite interruptions and late or out-of-order input."""

import itertools
import math
import random
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from slotstar import catalog
from slotstar.jobs import merges
from slotstar.sources import filesystem
from slotstar.sources.inline import inline_table
from slotstar.sources.tables import (
    STORE_ORDER_LINES,
    STORE_RETURNS,
    UNI_ACTIVITIES,
    UNI_PROGRAMMES,
)
from slotstar.sources.upserts import (
    LAYERS_PER_PARTITION,
    UpsertTable,
    find_compaction_start,
)
from slotstar.streaming.orders import stream_store_returns
from slotstar.streaming.runner import MicroBatchConfig
from slotstar.streaming.timetable import stream_cohort_day_hours, stream_room_occupancy
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    export_line,
    collect_sorted_rows,
    write_table,
)

INCREMENTAL_JOBS = (
    "cohort_sessions_upsert",
    "store_customer_upsert",
    "stream_cohort_day_hours",
    "stream_room_occupancy",
    "stream_store_returns",
)


@contextmanager
def stopped_at_second_commit(just_after: bool):
    """Interrupt the enclosed job immediately before or after its second commit."""
    original_commit = filesystem.commit
    commit_counter = itertools.count(1)

    def commit_with_interrupt(spark, folder):
        should_interrupt = "/landing/" not in folder and next(commit_counter) == 2
        if just_after or not should_interrupt:
            original_commit(spark, folder)
        if should_interrupt:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "commit", commit_with_interrupt)
        yield


def test_upserts_replace_by_key_and_are_idempotent_across_snapshots(spark, tmp_path):
    schema = "key string, value bigint"

    def open_table():
        return UpsertTable(
            spark, str(tmp_path), schema, ["key"], layers_per_partition=1
        )

    batches = {
        "one": [("a", 1), (None, 1)],
        "two": [("a", None), ("b", 2)],
        "none": [],
        "last": [(None, 4)],
        "": [],
    }
    for name, rows in batches.items():
        open_table().upsert(name, inline_table(spark, rows, schema))
    assert open_table().upsert("one", inline_table(spark, [("a", 99)], schema)) == 1

    table = open_table()
    assert_same_rows(table.read(), [("a", None), ("b", 2), (None, 4)])
    assert_same_rows(table.read(version=3), [("a", None), ("b", 2), (None, 1)])
    assert_same_rows(
        table.read(matching=inline_table(spark, [(None,)], "key string")), [(None, 4)]
    )
    assert table.superseded_snapshots() == [
        f"{tmp_path}/snapshots/0000000002/part_no=0"
    ]


def test_only_frequently_updated_partitions_are_compacted(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key int, value int",
        ["key"],
        col("key") % 2,
        layers_per_partition=2,
    )
    for value, keys in enumerate([(0, 1, 3), (1,), (1,)]):
        table.upsert(
            str(value),
            inline_table(spark, [(key, value) for key in keys], "key int, value int"),
        )
    assert [folder.name for folder in tmp_path.glob("snapshots/*/part_no=*")] == [
        "part_no=1"
    ]
    assert_same_rows(table.read(), [(0, 0), (1, 2), (3, 0)])


@pytest.mark.parametrize("spread", [0, 2], ids=["equal_batches", "uneven_batches"])
def test_write_amplification_is_logarithmic_in_batch_count(spread):
    rng = random.Random(0)
    num_batches = 20_000
    sizes = []
    rewrites = []
    for _ in range(num_batches):
        sizes = [*sizes, rng.lognormvariate(0, spread)]
        rewrites = [*rewrites, 0]
        if len(sizes) > LAYERS_PER_PARTITION:
            start = find_compaction_start(sizes)
            sizes[start:], rewrites[start:] = [sum(sizes[start:])], [
                max(rewrites[start:]) + 1
            ]
        assert len(sizes) <= LAYERS_PER_PARTITION
    assert max(rewrites) < 2 * math.log2(num_batches)


def test_small_batches_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(
            spark,
            str(tmp_path),
            "key bigint, value string",
            ["key"],
            layers_per_partition=2,
        )

    expected = {}
    for batch_id, keys in enumerate(
        [range(40_000), *(range(n * 250, n * 250 + 300) for n in range(12))]
    ):
        batch_df = spark.range(keys.start, keys.stop).selectExpr(
            "id AS key", f"md5(string(id * 99 + {batch_id})) AS value"
        )
        open_table().upsert(str(batch_id), batch_df)
        expected |= dict(batch_df.collect())
    rewritten_rows = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("snapshots/*/*/*.parquet")
    )
    assert 0 < rewritten_rows < 12 * 300 * math.log2(12)
    assert (
        len(open_table().read().inputFiles()) <= 4
        and dict(open_table().read().collect()) == expected
    )


@pytest.mark.parametrize("job", ["cohort_sessions_upsert", "stream_cohort_day_hours"])
def test_single_day_batch_reads_only_its_month_partition(
    spark, tmp_path, monkeypatch, job
):
    run_job = catalog.queries()[job]
    original_read = UpsertTable.read
    scanned_partitions = set()

    def read_and_track_partitions(table, **options):
        df = original_read(table, **options)
        if options:
            scanned_partitions.update(
                file.split("/")[-2]
                for file in df.inputFiles()
                if "/changes/0000000001-" in file
            )
        return df

    write_table(tmp_path, UNI_PROGRAMMES, [])
    write_table(
        tmp_path,
        UNI_ACTIVITIES,
        [export_line(n, activity_date=f"1-{n}-2015") for n in range(1, 7)],
        "term",
    )
    run_job(spark, str(tmp_path), str(tmp_path / "out"))
    write_table(tmp_path, UNI_ACTIVITIES, [export_line(9, export_year="late")], "day")
    monkeypatch.setattr(UpsertTable, "read", read_and_track_partitions)
    run_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert scanned_partitions == {"part_no=1502"}


@pytest.mark.parametrize(
    "just_after", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, sample_dir, tmp_path, job, just_after
):
    run_job = catalog.queries()[job]
    with stopped_at_second_commit(just_after):
        run_job(spark, sample_dir, str(tmp_path))
    assert_matches_sql(run_job(spark, sample_dir, str(tmp_path)), sample_dir, job)


def test_session_upsert_matches_batch_result_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        log_df = merges.cohort_sessions_upsert(spark, odd_dir, str(tmp_path))
        assert_matches_sql(log_df, odd_dir, "cohort_sessions_upsert")
        assert_matches_sql(
            merges.get_session_table(spark, str(tmp_path)).read(),
            odd_dir,
            "cohort_sessions",
        )


def test_customer_ids_are_stable_across_new_years_and_late_lines(spark, tmp_path):
    def upsert_customers(part, *orders):
        lines = [
            {"row_id": n, "order_id": n, "customer_name": name, "order_date": day}
            for n, name, day in orders
        ]
        write_table(tmp_path, STORE_ORDER_LINES, lines, part)
        customers_df = merges.store_customer_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return customers_df.select(
            "customer_id", "customer_name", "lines", "last_order_date"
        )

    assert_same_rows(
        upsert_customers("2010", (1, "Zoe", "1/1/2010")),
        [(1, "Zoe", 1, date(2010, 1, 1))],
    )
    expected = [(1, "Zoe", 2, date(2011, 1, 1)), (2, "Ann", 1, date(2011, 1, 2))]
    assert_same_rows(
        upsert_customers("2011", (2, "Zoe", "1/1/2011"), (3, "Ann", "2/1/2011")),
        expected,
    )
    with_late_lines = [
        (1, "Zoe", 3, date(2011, 1, 1)),
        expected[1],
        (3, "Abe", 1, date(2010, 6, 1)),
    ]
    assert_same_rows(
        upsert_customers("late", (4, "Zoe", "1/5/2010"), (5, "Abe", "1/6/2010")),
        with_late_lines,
    )
    assert_same_rows(upsert_customers("nothing new"), with_late_lines)


def test_export_with_appended_lines_is_reprocessed(spark, tmp_path):
    def upsert_sessions(part, *lines):
        write_table(tmp_path, UNI_ACTIVITIES, lines, part)
        log_df = merges.cohort_sessions_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(log_df), collect_sorted_rows(
            merges.get_session_table(spark, str(tmp_path / "out"))
            .read()
            .select("line_no")
        )

    write_table(tmp_path, UNI_PROGRAMMES, [])
    assert upsert_sessions("first", export_line(5)) == (
        [("2014-2015", 1, 1, 0, 1)],
        [(5,)],
    )
    late_lines = (export_line(2), export_line(9, time_from="13:45:00"))
    assert upsert_sessions("late", *late_lines) == (
        [("2014-2015", 2, 1, 1, 2)],
        [(2,), (9,)],
    )


def test_modified_export_with_same_row_count_is_reprocessed(spark, tmp_path):
    def upsert_sessions(line, full_name):
        write_table(tmp_path, UNI_ACTIVITIES, [line])
        write_table(
            tmp_path, UNI_PROGRAMMES, [{"abbreviation": "AB", "full_name": full_name}]
        )
        merges.cohort_sessions_upsert(spark, str(tmp_path), str(tmp_path / "out"))
        sessions_df = merges.get_session_table(spark, str(tmp_path / "out")).read()
        return collect_sorted_rows(
            sessions_df.select("line_no", "hours", "programme_name")
        )

    assert upsert_sessions(export_line(5), "B Art") == [(5, 1.75, "Art")]
    for name in ("Art", "Design", "Art"):
        assert upsert_sessions(export_line(2, time_to="12:30:00"), f"B {name}") == [
            (2, 3.75, name)
        ]


def test_modified_order_year_with_same_row_count_replaces_stored_year(spark, tmp_path):
    def upsert_customers(name):
        line = {
            "row_id": 1,
            "order_id": 1,
            "customer_name": name,
            "order_date": "1/1/2010",
        }
        write_table(tmp_path, STORE_ORDER_LINES, [line])
        customers_df = merges.store_customer_upsert(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_sorted_rows(
            customers_df.select(
                "customer_id", "customer_name", "lines", "first_order_date"
            )
        )

    upsert_customers("Zoe")
    assert upsert_customers("Ann") == [
        (1, "Zoe", 0, None),
        (2, "Ann", 1, date(2010, 1, 1)),
    ]


@pytest.mark.parametrize(
    "job", [job for job in INCREMENTAL_JOBS if job.startswith("stream_")]
)
def test_single_file_stream_processes_appends_once_and_rejects_modified_rows(
    spark, tmp_path, job
):
    def run_stream(*row_ids):
        lines = [
            export_line(n, room=f"NH {n}", activity_date=f"{n}-2-2015") for n in row_ids
        ]
        write_table(tmp_path, UNI_ACTIVITIES, lines)
        write_table(
            tmp_path, STORE_ORDER_LINES, [{"row_id": n, "order_id": 7} for n in row_ids]
        )
        return catalog.queries()[job](spark, str(tmp_path), str(tmp_path / "out"))

    write_table(tmp_path, STORE_RETURNS, [])
    write_table(tmp_path, UNI_PROGRAMMES, [])
    run_stream(1)
    assert_matches_sql(run_stream(2, 1), str(tmp_path), job)
    with pytest.raises(ValueError, match="changed after they were streamed"):
        run_stream(2, 3)


def test_micro_batches_respect_max_batch_bytes(spark, tmp_path):
    for line_no in range(3):
        write_table(tmp_path, UNI_ACTIVITIES, [export_line(line_no)], f"part {line_no}")
    stream_room_occupancy(
        spark,
        str(tmp_path),
        str(tmp_path / "out"),
        MicroBatchConfig(batches=1, max_batch_bytes=100),
    )
    assert len(list(tmp_path.glob("out/room_months/changes/*"))) == 3


def test_stream_uses_rocksdb_state_store(spark, sample_dir, tmp_path):
    original_conf = spark.conf.getAll
    assert_matches_sql(
        stream_store_returns(spark, sample_dir, str(tmp_path)),
        sample_dir,
        "stream_store_returns",
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_late_line_with_lower_line_number_replaces_session(spark, tmp_path):
    def run_stream(part, *lines):
        write_table(tmp_path, UNI_ACTIVITIES, lines, part)
        return stream_cohort_day_hours(
            spark, str(tmp_path), str(tmp_path / "out")
        ).select("sessions", "contact_hours")

    afternoon = export_line(60, time_from="13:00:00", time_to="14:00:00")
    assert_same_rows(run_stream("first", export_line(50), afternoon), [(2, 2.75)])
    assert_same_rows(
        run_stream("late", export_line(40, time_to="09:45:00"), export_line(70)),
        [(2, 2.0)],
    )
    assert_same_rows(run_stream("cancels_out", export_line(30, time_to="07:45:00")), [])


def test_stream_handles_return_arriving_before_its_order(spark, tmp_path):
    def run_stream(part, lines, returns):
        write_table(tmp_path, STORE_ORDER_LINES, lines, part)
        write_table(tmp_path, STORE_RETURNS, returns, part)
        return stream_store_returns(spark, str(tmp_path), str(tmp_path / "out"))

    return_rows = [{"order_id": 7, "status": "Returned"}]
    assert_same_rows(
        run_stream("first", [], return_rows), [(7, 0, 0, Decimal("0.00"), "Returned")]
    )
    line = {
        "row_id": 1,
        "order_id": 7,
        "order_date": "1/1/10",
        "ship_date": "4/1/10",
        "sales_amount": Decimal("9.50"),
    }
    assert_same_rows(
        run_stream("second", [line], return_rows),
        [(7, 1, 1, Decimal("9.50"), "Returned")],
    )
