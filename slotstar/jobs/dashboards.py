"""Job that builds the sales dashboard reports from saved star schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from slotstar.jobs.stars import store_star_load, wholesale_star_load
from slotstar.operators.numbering import top_n_with_ties
from slotstar.operators.star import Star
from slotstar.session import map_concurrently
from slotstar.sources.outputs import OutputFolder
from slotstar.warehouse import reports, store, wholesale

# Maps each report to its label column and ranking expression.
_TOP_N_COLUMNS = {
    "top_customers": ("customer_name", "sales_amount"),
    "top_products": ("product_name", "sales_amount"),
    "largest_losses": ("product_subcategory", "-profit"),
    "most_returns": ("product_subcategory", "returned_lines"),
    "most_late": ("product_subcategory", "late_lines"),
}


def read_star(spark: SparkSession, star_dir: str, star: Star) -> DataFrame:
    """Read a saved star schema and join its fact table to all its dimension tables."""
    folder = OutputFolder(spark, star_dir)
    return star.flatten({name: folder.read(name) for name in star.table_names})


def build_star_reports(
    spark: SparkSession, wholesale_dir: str, store_dir: str
) -> dict[str, DataFrame]:
    """Build the five sales reports from previously saved star schemas."""
    wholesale_df = read_star(spark, wholesale_dir, wholesale.LINE_AMOUNT_STAR)
    store_df = read_star(spark, store_dir, store.STAR)
    return {
        "top_customers": reports.aggregate_amount_by(
            wholesale_df, "customer_name", "sales_amount"
        ),
        "top_products": reports.aggregate_amount_by(
            wholesale_df, "product_name", "sales_amount"
        ),
        "largest_losses": reports.aggregate_amount_by(
            store_df, "product_subcategory", "profit"
        ),
        "most_returns": reports.aggregate_returns_by(store_df, "product_subcategory"),
        "most_late": reports.aggregate_lateness_by(store_df, "product_subcategory"),
    }


def sales_dashboard_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, places: int = 10
) -> DataFrame:
    """Load the `wholesale` and `store` star schemas, write the five sales reports and return the top rows of each."""
    output = OutputFolder(spark, output_dir)
    loaders = {
        output.path("wholesale"): wholesale_star_load,
        output.path("store"): store_star_load,
    }
    map_concurrently(
        spark, lambda star_dir: loaders[star_dir](spark, input_dir, star_dir), loaders
    )
    saved_reports = output.save_all(build_star_reports(spark, *loaders))
    report_dfs = (
        saved_reports[name].selectExpr(
            f"'{name}' AS sheet", f"{label_column} AS label", f"{metric_expr} AS amount"
        )
        for name, (label_column, metric_expr) in _TOP_N_COLUMNS.items()
    )
    return top_n_with_ties(
        reduce(DataFrame.union, report_dfs), "amount", ["sheet"], places
    )
