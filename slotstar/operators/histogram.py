"""Equal-width histograms of numeric columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, width_bucket

from slotstar.sources.inline import inline_table

_BIN_SCHEMA = "bin_no int, lower_edge double, upper_edge double"


def histogram(df: DataFrame, column: str, num_bins: int, count_col: str) -> DataFrame:
    """Count non-null values, as `count_col`, in `num_bins` equal-width bins spanning the column's range.

    Bins include their lower edge; the last also includes its upper edge. Empty bins get a count of 0.
    Returns an empty DataFrame if there are fewer than two distinct values.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low == high:
        return inline_table(df.sparkSession, [], f"{_BIN_SCHEMA}, {count_col} bigint")

    edges = [*(low + (high - low) * i / num_bins for i in range(num_bins)), high]
    all_bins = inline_table(
        df.sparkSession, zip(range(1, num_bins + 1), edges, edges[1:]), _BIN_SCHEMA
    )
    bin_no = least(
        width_bucket(column, lit(low), lit(high), num_bins), lit(num_bins)
    ).cast("int")
    counts = (
        df.dropna(subset=column)
        .groupBy(bin_no.alias("bin_no"))
        .agg(count("*").alias(count_col))
    )
    return (
        all_bins.join(counts, "bin_no", "left").fillna({count_col: 0}).orderBy("bin_no")
    )
