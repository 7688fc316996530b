"""Loaders shared by queries and jobs to read and clean the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.models import births
from slotstar.sources import tables
from slotstar.timetable import activities, cohorts, college, teachers
from slotstar.warehouse import store, wholesale


def uni_parsed(spark: SparkSession, input_dir: str) -> DataFrame:
    return activities.parse_activities(tables.UNI_ACTIVITIES.read(spark, input_dir))


def uni_course_activities(spark: SparkSession, input_dir: str) -> DataFrame:
    return activities.course_activities(uni_parsed(spark, input_dir))


def uni_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    return cohorts.cohort_sessions(uni_parsed(spark, input_dir))


def uni_teacher_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    return teachers.build_teacher_sessions(
        uni_sessions(spark, input_dir), tables.COURSE_TEACHERS_EN.read(spark, input_dir)
    )


def teacher_list(spark: SparkSession, input_dir: str) -> DataFrame:
    english = tables.COURSE_TEACHERS_EN.read(spark, input_dir)
    dutch = tables.COURSE_TEACHERS_NL.read(spark, input_dir)
    return teachers.union_teacher_lists(english, dutch)


def college_lessons(spark: SparkSession, input_dir: str) -> DataFrame:
    return college.parse_lessons(tables.COLLEGE_ACTIVITIES.read(spark, input_dir))


def college_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    return college.college_sessions(college_lessons(spark, input_dir))


def college_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return college.explode_segments(college_sessions(spark, input_dir))


def wholesale_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return wholesale.clean_lines(tables.WHOLESALE_LINES.read(spark, input_dir))


def store_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return store.clean_lines(tables.STORE_ORDER_LINES.read(spark, input_dir))


def store_fact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build fact rows from the cleaned order lines and unmatched returns."""
    lines = store_lines(spark, input_dir)
    return store.build_fact_rows(
        lines,
        store.find_unmatched_returns(
            lines, tables.STORE_RETURNS.read(spark, input_dir)
        ),
    )


def store_rows_with_status(spark: SparkSession, input_dir: str) -> DataFrame:
    returns = tables.STORE_RETURNS.read(spark, input_dir)
    return store.with_return_status(store_fact_rows(spark, input_dir), returns)


def recoded_births(spark: SparkSession, input_dir: str) -> DataFrame:
    return births.recode(tables.BIRTHS.read(spark, input_dir))
