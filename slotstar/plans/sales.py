"""Queries for wholesale and retail sales.

Each star schema contains exactly the cleaned order lines, so these reports aggregate the lines directly
instead of building fact and dimension tables only to join them back together.
"""

from pyspark.sql import DataFrame, SparkSession

from slotstar.operators.profile import profile_tables
from slotstar.operators.star import FACT
from slotstar.plans import inputs
from slotstar.sources.outputs import OutputFolder
from slotstar.warehouse import reports, store


def sales_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate wholesale sales by customer name."""
    return reports.aggregate_amount_by(
        inputs.wholesale_lines(spark, input_dir), "customer_name", "sales_amount"
    )


def sales_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate wholesale sales by product name."""
    return reports.aggregate_amount_by(
        inputs.wholesale_lines(spark, input_dir), "product_name", "sales_amount"
    )


def store_lines_cleaned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return retail order lines with parsed dates and numbers and a late-shipment flag."""
    shipping_columns = ("order_date", "ship_date", "ship_days", "late")
    numeric_columns = ("profit", "discount", "shipping_cost", "product_base_margin")
    return inputs.store_lines(spark, input_dir).select(
        "row_id", "order_id", *shipping_columns, *numeric_columns
    )


def store_lines_with_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """List retail order lines with their return status, including returns with no matching order."""
    lines = inputs.store_rows_with_status(spark, input_dir)
    return lines.select(
        "order_id", "row_id", "product_subcategory", "sales_amount", "return_status"
    )


def store_customer_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the retail customer dimension, with consecutive surrogate keys assigned in sort order."""
    return store.CUSTOMER.build(inputs.store_fact_rows(spark, input_dir))


def store_star_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each column of the retail star schema: data type and row, null and distinct counts."""
    cleaned = inputs.store_rows_with_status(spark, input_dir)
    lines = OutputFolder(spark).stage(
        "lines", cleaned.select(*store.STAR.source_columns)
    )
    dimensions = store.STAR.build_dimensions(lines)
    return profile_tables(
        {FACT: store.STAR.build_fact(lines, dimensions), **dimensions}
    )


def profit_by_subcategory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate retail profit or loss by product subcategory."""
    return reports.aggregate_amount_by(
        inputs.store_fact_rows(spark, input_dir), "product_subcategory", "profit"
    )


def returns_by_subcategory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count returned order lines per product subcategory."""
    return reports.aggregate_returns_by(
        inputs.store_rows_with_status(spark, input_dir), "product_subcategory"
    )


def late_by_subcategory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count order lines shipped late per product subcategory."""
    return reports.aggregate_lateness_by(
        inputs.store_fact_rows(spark, input_dir), "product_subcategory"
    )


def approx_profit_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate line profit quantiles per subcategory, to distinguish frequent losses from a few large ones."""
    return reports.estimate_profit_quantiles_by(
        inputs.store_lines(spark, input_dir), "product_subcategory"
    )
