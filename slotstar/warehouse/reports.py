"""Sales reports.

Each report takes denormalized rows with both measures and attributes: either a flattened star schema
or the cleaned lines it is built from. Both inputs give the same result.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from slotstar.functions.numeric import MONEY, percentage, sum_or_zero
from slotstar.warehouse.store import LATE, NOT_LATE, RETURNED

PROFIT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A KLL sketch of this size has a rank error below 0.1% and takes about 100 kB.
_SKETCH_SIZE = 4096


def aggregate_amount_by(df: DataFrame, attribute: str, amount_col: str) -> DataFrame:
    """Count `lines` and compute the exact sum of `amount_col`, grouped by `attribute`."""
    return df.groupBy(attribute).agg(
        count("*").alias("lines"), sum_or_zero(amount_col).alias(amount_col)
    )


def aggregate_returns_by(df: DataFrame, attribute: str) -> DataFrame:
    """Compute total lines, returned lines and the return percentage, grouped by `attribute`."""
    returned_count = count_if(col("return_status") == RETURNED)
    counts = df.groupBy(attribute).agg(
        count("*").alias("lines"), returned_count.alias("returned_lines")
    )
    return counts.withColumn(
        "returned_percentage", percentage("returned_lines", "lines")
    )


def aggregate_lateness_by(df: DataFrame, attribute: str) -> DataFrame:
    """Count lines with a late, on-time or unknown shipping status, grouped by `attribute`."""
    late = col("late")
    return df.groupBy(attribute).agg(
        count_if(late == LATE).alias("late_lines"),
        count_if(late == NOT_LATE).alias("not_late_lines"),
        count_if(late.isNull()).alias("unknown_lines"),
    )


def estimate_profit_quantiles_by(
    df: DataFrame, attribute: str, quantiles: Mapping[str, float] = PROFIT_QUANTILES
) -> DataFrame:
    """Estimate quantiles of line profit, grouped by `attribute`; only sketches are shuffled.

    The sketch stores integer cents. `percentile_approx` would convert them to doubles and could
    return an amount that does not occur in the data.
    """
    sketch = kll_sketch_agg_bigint(expr("bigint(profit * 100)"), _SKETCH_SIZE)
    sketches = (
        df.groupBy(attribute)
        .agg(count("profit").alias("lines"), sketch.alias("sketch"))
        .filter("lines > 0")
    )
    quantile_columns = [
        (
            kll_sketch_get_quantile_bigint("sketch", lit(probability)).cast(
                "decimal(18,0)"
            )
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, probability in quantiles.items()
    ]
    return sketches.select(attribute, "lines", *quantile_columns)
