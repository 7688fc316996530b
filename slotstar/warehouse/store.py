"""Retail sales star schema: order lines with shipping lateness, profit and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    create_map,
    datediff,
    expr,
    lit,
    map_concat,
    map_filter,
    try_element_at,
    when,
)

from slotstar.functions.numeric import parse_amount
from slotstar.functions.temporal import parse_year_last_date
from slotstar.operators.joins import null_safe_join
from slotstar.operators.numbering import number_rows
from slotstar.operators.star import Dimension, Star

PRODUCT = Dimension(
    "product", ("product_name", "product_category", "product_subcategory")
)
CUSTOMER = Dimension(
    "customer", ("customer_name", "province", "sales_region", "customer_segment")
)
RETURN_STATUS = Dimension("return_status", ("return_status",))
STAR = Star(
    (
        "order_id",
        "row_id",
        "order_date",
        "order_quantity",
        "sales_amount",
        "profit",
        "unit_price",
        "shipping_cost",
        "late",
    ),
    (PRODUCT, CUSTOMER, RETURN_STATUS),
)

# Schema of the customer dimension that is updated incrementally from batches.
CUSTOMER_HISTORY_SCHEMA = """customer_id bigint, customer_name string, province string, sales_region string,
    customer_segment string, lines bigint, first_order_date date, last_order_date date,
    periods map<string, struct<lines: bigint, first_order_date: date, last_order_date: date>>"""

# An order should ship within this many days.
MAX_SHIP_DAYS = 2

# Values of the `late` and `return_status` columns.
LATE, NOT_LATE = "Late", "NotLate"
RETURNED, NOT_RETURNED = "Returned", "NotReturned"

# The source file uses a decimal comma for these columns, but a decimal point and comma thousands separators for profit.
_DECIMAL_COMMA_COLUMNS = ("discount", "shipping_cost", "product_base_margin")


def clean_lines(lines: DataFrame, max_ship_days: int = MAX_SHIP_DAYS) -> DataFrame:
    """Parse dates and numbers, and add `ship_days` and `late`, which are null if either date is missing."""
    parsed = lines.withColumns(
        {
            **{
                name: parse_year_last_date(lines[name], day_first=True)
                for name in ("order_date", "ship_date")
            },
            **{
                name: parse_amount(lines[name], decimal_mark=",")
                for name in _DECIMAL_COMMA_COLUMNS
            },
            "profit": parse_amount(lines["profit"], grouping_mark=","),
        }
    )
    ship_days = datediff("ship_date", "order_date")
    late = when(ship_days > max_ship_days, LATE).when(
        ship_days <= max_ship_days, NOT_LATE
    )
    return parsed.withColumns({"ship_days": ship_days, "late": late})


def find_unmatched_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Find the distinct `order_id` values in `returns` that have no matching order line."""
    return (
        returns.select("order_id")
        .distinct()
        .join(lines.select("order_id").distinct(), "order_id", "anti")
    )


def build_fact_rows(lines: DataFrame, unmatched_returns: DataFrame) -> DataFrame:
    """Union the order lines with a null-padded row per unmatched return, so that no return is lost."""
    return lines.unionByName(unmatched_returns, allowMissingColumns=True)


def deduplicate_returns(returns: DataFrame) -> DataFrame:
    """Deduplicate returns by `order_id`, keeping the status that sorts first."""
    return returns.groupBy("order_id").agg(F.min("status").alias("status"))


def with_return_status(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add each order's `return_status`, using the status that sorts first if the order has several returns."""
    statuses = deduplicate_returns(returns).withColumnRenamed("status", "return_status")
    return null_safe_join(df, statuses, ["order_id"]).fillna(
        {"return_status": NOT_RETURNED}
    )


def aggregate_customer_activity(
    cleaned_lines: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate the number of `lines` and the first and last order date per customer."""
    return cleaned_lines.groupBy(*extra_keys, *CUSTOMER.attributes).agg(
        expr("count(*) AS lines"),
        expr("min(order_date) AS first_order_date"),
        expr("max(order_date) AS last_order_date"),
    )


def build_customer_upserts(
    customer_dim: DataFrame, activity: DataFrame, period: str
) -> DataFrame:
    """Build the dimension rows to upsert from one period's `aggregate_customer_activity` output.

    Existing customers keep their surrogate key; new ones get the next keys in sorted order. The activity
    overwrites everything stored for the period, so a period can be reprocessed even if its data has changed.
    """
    incoming = activity.selectExpr(
        *CUSTOMER.attributes, "struct(lines, first_order_date, last_order_date) AS now"
    )
    existing = customer_dim.select(CUSTOMER.key, *CUSTOMER.attributes, "periods")
    joined = null_safe_join(incoming, existing, CUSTOMER.attributes, "full")
    changed = joined.filter(
        ~joined["now"].eqNullSafe(try_element_at("periods", lit(period)))
    )
    numbered = number_rows(
        changed, [asc_nulls_first(CUSTOMER.key), *CUSTOMER.attributes], "_place"
    )
    max_id = customer_dim.agg(coalesce(F.max(CUSTOMER.key), lit(0))).scalar()

    current_period = create_map(lit(period), "now")
    other_periods = map_filter("periods", lambda key, _: key != period)
    upserts = numbered.select(
        coalesce(CUSTOMER.key, col("_place") + max_id).alias(CUSTOMER.key),
        *CUSTOMER.attributes,
        coalesce(map_concat(other_periods, current_period), current_period).alias(
            "periods"
        ),
    )
    return upserts.selectExpr(
        "*",
        "aggregate(map_values(periods).lines, 0L, (sum, lines) -> sum + coalesce(lines, 0)) AS lines",
        "array_min(map_values(periods).first_order_date) AS first_order_date",
        "array_max(map_values(periods).last_order_date) AS last_order_date",
    )
