"""Check that physical plans scale to large and skewed inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from slotstar import catalog
from slotstar.jobs.ingest import timetable_sources_load
from slotstar.operators.numbering import number_rows, top_n_with_ties
from slotstar.plans import inputs, preparation, sales, students
from slotstar.session import settings
from slotstar.sources.tables import UNI_ACTIVITIES
from slotstar.timetable import dimensions, quality, teachers
from slotstar.warehouse import store
from tests.support import (
    LARGE_DATA_CONF,
    SKEWED_DATA_CONF,
    export_line,
    get_physical_plan,
    capture_executed_plans,
    write_table,
)

BATCH_QUERIES = [name for name in catalog.queries() if not name.startswith("stream_")]


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_avoid_cartesian_products_forced_broadcasts_and_single_task_stages(
    spark, empty_dir, name
):
    with settings(spark, LARGE_DATA_CONF):
        plans = capture_executed_plans(
            lambda: catalog.queries()[name](spark, empty_dir)
        )
    assert not re.search(
        "Cartesian|Broadcast|EvalPython|collect_list|collect_set|Coalesce 1", plans
    )
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plans)
    assert "file_bytes" in plans or not re.search("MapIn(Arrow|Pandas)", plans)


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("room_occupancy_yearly", "uni_activities", 1),
        ("building_occupancy_targets", "uni_activities", 1),
        ("room_day_hours", "uni_activities", 1),
        ("export_file_audit", "export_files", 1),
        ("read_activity_exports", "export_files", 1),
    ],
)
def test_large_input_is_not_rescanned(spark, odd_dir, name, table, scans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            capture_executed_plans(
                lambda: catalog.queries()[name](spark, odd_dir)
            ).count(f"/{table}.parquet]")
            == scans
        )


def test_load_splits_each_text_file_into_records_once(spark, odd_dir):
    assert (
        capture_executed_plans(lambda: timetable_sources_load(spark, odd_dir)).count(
            "MapInArrow read("
        )
        == 1
    )


def test_contact_hours_use_column_pruning_and_partial_aggregation(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(students.cohort_day_contact_hours(spark, sample_dir))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "time_from" in read_schema and not re.search(
        "description|room|activity_type", read_schema
    )
    assert (
        "partial_min_by" in plan
        and "partial_sum" in plan
        and not re.search("Window|Sort", plan)
    )
    assert plan.count("regexp_extract_all") == 1


def test_sales_report_parses_only_required_columns(spark, sample_dir):
    plan = get_physical_plan(sales.profit_by_subcategory(spark, sample_dir))
    assert not re.search("order_date|discount|status", plan)


def make_skewed_df(spark, key_col):
    """Return 30,000 rows, a third of which have the hot key 0."""
    df = spark.range(30_000, numPartitions=8)
    return df.selectExpr(
        "id", f"if(id % 3 = 0, 0, id % 500) AS {key_col}", "md5(string(id)) AS room"
    )


def test_return_status_uses_skew_join_for_hot_order_key(spark):
    returns_df = spark.range(500).selectExpr("id AS order_id", "'Returned' AS status")
    with settings(spark, SKEWED_DATA_CONF):
        assert "skew=true" in get_final_plan(
            store.with_return_status(make_skewed_df(spark, "order_id"), returns_df)
        )


def test_teacher_queries_use_skew_join_for_hot_course_key(spark):
    stub_cols = {
        name: col("id")
        for name in (
            "line_no",
            "activity_id",
            "session_date",
            "start_ts",
            "end_ts",
            "seconds",
        )
    }
    sessions_df = (
        make_skewed_df(spark, "code")
        .selectExpr("*", "string(code) AS course", "code % 2 AS year")
        .withColumns(stub_cols)
    )
    staff_df = spark.range(500).selectExpr(
        "string(id) AS course", "id AS teacher_id", "md5(string(id)) AS teachernr"
    )
    assignments_df = staff_df.selectExpr(
        "course AS cursus", "teacher_id % 2 AS collegejaar", "teachernr AS medewerker"
    )
    with settings(spark, SKEWED_DATA_CONF):
        joined_dfs = [
            teachers.build_teacher_sessions(
                sessions_df, staff_df.withColumnRenamed("teachernr", "teacher_lastname")
            ),
            teachers.staffed_activities(sessions_df, assignments_df),
        ]
        assert [
            "skew=true" in get_final_plan(joined_df) for joined_df in joined_dfs
        ] == [True] * 2


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def test_number_rows_balances_partitions_with_skewed_leading_key(spark):
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = number_rows(make_skewed_df(spark, "key"), ["key", "id"], "number")
        partition_sizes = [
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 30_000 / 4


def make_dropped_duplicates(spark, folder):
    """Write 6,400 copies of one booking and return the 6,399 lines dropped as duplicates."""
    write_table(folder, UNI_ACTIVITIES, map(export_line, range(6400)))
    return quality.get_dropped_lines(
        UNI_ACTIVITIES.read(spark, str(folder)), inputs.uni_parsed(spark, str(folder))
    )


def test_dropped_lines_keep_adjacent_lines_colocated_without_sorting(spark, tmp_path):
    with settings(spark, LARGE_DATA_CONF):
        dropped_df = make_dropped_duplicates(spark, tmp_path)
        assert "Sort" not in get_final_plan(dropped_df)
        partition_by_line = dict(
            dropped_df.select("line_no", spark_partition_id()).collect()
        )
    assert sorted(partition_by_line) == list(range(1, 6400))
    assert (
        sum(
            partition_by_line[line_no] != partition_by_line[line_no + 1]
            for line_no in range(1, 6399)
        )
        < 100
    )
    assert max(Counter(partition_by_line.values()).values()) < 6400 / 4


def test_dropped_lines_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quality, "_LINES_PER_TASK", 500)
    assert make_dropped_duplicates(spark, tmp_path).rdd.getNumPartitions() == 13


def measure_max_sort_rows(df) -> int:
    """Execute the query and return the largest input row count of any Sort node. AQE must be disabled."""

    def get_sort_input_counts(node, below_sort: bool) -> list[int]:
        is_sort_input = below_sort and node.metrics().contains("numOutputRows")
        counts = (
            [node.metrics().apply("numOutputRows").value()] if is_sort_input else []
        )
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        below_sort = node.nodeName() == "Sort" or (below_sort and not is_sort_input)
        return counts + [
            count
            for child in children
            for count in get_sort_input_counts(child, below_sort)
        ]

    df.collect()
    return max(get_sort_input_counts(df._jdf.queryExecution().executedPlan(), False))


def test_top_n_sorts_only_a_small_subset_of_large_groups(spark, tmp_path):
    write_table(
        tmp_path,
        UNI_ACTIVITIES,
        (export_line(n, export_year=f"201{n % 3}") for n in range(9000, 0, -1)),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        preview_df = preparation.activity_export_preview(spark, str(tmp_path))
        latest_df = top_n_with_ties(
            UNI_ACTIVITIES.read(spark, str(tmp_path)), "line_no", ["export_year"], 6
        )
        assert (
            measure_max_sort_rows(preview_df) < 100
            and measure_max_sort_rows(latest_df) < 100
        )
    assert sorted(row["line_no"] for row in preview_df.collect()) == list(range(1, 19))
    assert sorted(row["line_no"] for row in latest_df.collect()) == list(
        range(8983, 9001)
    )
