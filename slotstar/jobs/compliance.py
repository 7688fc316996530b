"""Jobs that check timetables against student and teacher scheduling rules. Each writes a `report` table."""

from pyspark.sql import DataFrame, SparkSession

from slotstar.jobs.audits import save_by_code_validity
from slotstar.operators.rates import violation_rates
from slotstar.plans import inputs
from slotstar.session import pin
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.tables import (
    COLLEGE_ACTIVITIES,
    COURSE_TEACHERS_EN,
    UNI_ACTIVITIES,
    UNI_PROGRAMMES,
    validate_inputs,
)
from slotstar.timetable import activities, cohorts, college, days, teachers
from slotstar.timetable.limits import DEFAULT_LIMITS, Limits


def cohort_compliance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the violation rate of each student rule across the university's cohort days.

    Also writes `sessions` and the daily detail tables `contact_hours`, `spans` and `long_breaks`.
    """
    validate_inputs(spark, input_dir, UNI_ACTIVITIES, UNI_PROGRAMMES)
    output = OutputFolder(spark, output_dir)
    programmes = UNI_PROGRAMMES.read(spark, input_dir)
    sessions = output.save(
        "sessions",
        cohorts.session_table(inputs.uni_parsed(spark, input_dir), programmes),
    )
    cohort_days = pin(
        days.cohort_days(activities.with_year_and_duration(sessions), limits)
    )
    tables = {
        "contact_hours": days.contact_table(cohort_days),
        "spans": days.span_table(cohort_days),
        "long_breaks": days.break_table(cohort_days, programmes),
        "report": days.cohort_rates(cohort_days, limits),
    }
    return output.save_all(tables)["report"]


def programme_compliance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute violation rates for programme days and teacher days from all activities with a valid course code.

    Activity names do not need to include a cohort. Also writes `course_activities`, with invalid codes quarantined.
    """
    validate_inputs(spark, input_dir, UNI_ACTIVITIES, COURSE_TEACHERS_EN)
    output = OutputFolder(spark, output_dir)
    valid_df = save_by_code_validity(
        output, inputs.uni_course_activities(spark, input_dir)
    ).filter("status = 'valid'")
    student_rates = days.programme_rates(days.programme_days(valid_df, limits), limits)

    course_teachers = COURSE_TEACHERS_EN.read(spark, input_dir)
    teacher_sessions = teachers.build_teacher_sessions(
        valid_df.filter(activities.is_attended()), course_teachers, ignored_names=()
    )
    teacher_rules = {
        "teacher_over_8": "over_8",
        "teacher_first_and_last": "first_and_last",
    }
    teacher_rates = violation_rates(
        teachers.aggregate_teacher_days(teacher_sessions, limits), teacher_rules
    )
    return output.save("report", student_rates.union(teacher_rates))


def teacher_compliance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute workload rule violation rates across teacher days at each institution.

    Also writes `uni_teacher_days` and `college_teacher_days`.
    """
    validate_inputs(
        spark, input_dir, UNI_ACTIVITIES, COURSE_TEACHERS_EN, COLLEGE_ACTIVITIES
    )
    output = OutputFolder(spark, output_dir)
    tables = {
        "uni_teacher_days": teachers.aggregate_teacher_days(
            inputs.uni_teacher_sessions(spark, input_dir), limits
        ),
        "college_teacher_days": teachers.compute_teacher_spans(
            inputs.college_sessions(spark, input_dir), limits
        ),
    }
    uni_days, college_days = output.save_all(tables).values()
    uni_rates = violation_rates(
        uni_days, {"uni_over_8": "over_8", "uni_first_and_last": "first_and_last"}
    )
    return output.save(
        "report",
        uni_rates.union(
            violation_rates(college_days, {"college_span_over_8": "over_8"})
        ),
    )


def _save_college_sessions(output: OutputFolder, input_dir: str) -> DataFrame:
    validate_inputs(output.spark, input_dir, COLLEGE_ACTIVITIES)
    sessions = inputs.college_sessions(output.spark, input_dir).select(
        *college.SESSION_COLUMNS
    )
    return college.with_weekday_and_duration(output.save("sessions", sessions))


def college_compliance_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the college's rates of fragmented weeks and short days, overall and for part-time sessions.

    Also writes `sessions`.
    """
    output = OutputFolder(spark, output_dir)
    return output.save(
        "report",
        college.college_rates(_save_college_sessions(output, input_dir), limits),
    )


def college_study_mode_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare the college's violation rates for full-time and part-time students, including the long-break rule.

    Also writes `sessions`.
    """
    output = OutputFolder(spark, output_dir)
    sessions = _save_college_sessions(output, input_dir)
    modes = college.STUDY_MODES
    rates = college.college_rates(sessions, limits, modes).union(
        college.break_rates(sessions, limits, modes)
    )
    return output.save("report", rates)
