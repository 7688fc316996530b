"""Format definitions for supplier-delivered files."""

from functools import partial

from slotstar.functions.numeric import parse_exact_amount, parse_whole_number
from slotstar.functions.temporal import parse_year_last_date
from slotstar.sources.delimited import DelimitedFormat
from slotstar.sources.workbooks import SheetColumn, SheetFormat
from slotstar.timetable.activities import EXPORT_FIELDS

ACTIVITY_EXPORT = DelimitedFormat(
    kind="activities", separators=(",",), columns=EXPORT_FIELDS
)

# The scheduling system has used both separators in its exports over the years.
YEARLY_EXPORT = DelimitedFormat(
    kind="activities", separators=(";", ","), columns=EXPORT_FIELDS
)

WHOLESALE_EXPORT = DelimitedFormat(
    kind="wholesale",
    separators=(";",),
    columns=(
        "order_id",
        "order_date",
        "customer_name",
        "customer_country",
        "product_name",
        "product_category",
        "order_price_total",
        "product_order_price_total",
    ),
    parsers={
        "order_id": parse_whole_number,
        "order_date": partial(parse_year_last_date, day_first=False),
        "order_price_total": parse_exact_amount,
        "product_order_price_total": parse_exact_amount,
    },
    required=("order_id",),
)

RETURNS_EXPORT = DelimitedFormat(
    kind="returns",
    separators=(";",),
    columns=("order_id", "status"),
    parsers={"order_id": parse_whole_number},
    required=("order_id",),
)

TEXT_EXPORTS = (ACTIVITY_EXPORT, WHOLESALE_EXPORT, RETURNS_EXPORT)

TEACHER_WORKBOOK = SheetFormat(
    kind="teachers",
    header_row=4,
    columns=(
        SheetColumn("collegeyear", "int"),
        SheetColumn("course"),
        SheetColumn("coursename"),
        SheetColumn("teachernr"),
        SheetColumn("teacher_lastname"),
    ),
)

PROGRAMME_WORKBOOK = SheetFormat(
    kind="programmes",
    header_row=1,
    columns=(
        SheetColumn("abbreviation", header="Abbreviation"),
        SheetColumn("full_name", header="Name"),
    ),
)

# Header spellings intentionally match the college's source workbook.
COLLEGE_WORKBOOK = SheetFormat(
    kind="college",
    header_row=1,
    columns=(
        SheetColumn("date_serial", "int", header="DATE"),
        SheetColumn("start_fraction", "double", header="START"),
        SheetColumn("end_fraction", "double", header="END"),
        SheetColumn("school_year", header="SCHOOLYEAR"),
        SheetColumn("calendar_week", "int", header="CALENDER_WEEK"),
        SheetColumn("activity", header="ACTIVITY"),
        SheetColumn("class_code", header="CLASS"),
        SheetColumn("educ_code", header="EDUC.CODE1"),
        SheetColumn("course_code", header="COURSECODE"),
        SheetColumn("teacher_name", header="NAMEFULL"),
    ),
)
