"""Rankings of programmes, teachers and rooms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotstar.functions.numeric import strict_sum
from slotstar.functions.temporal import seconds_to_hours
from slotstar.operators.numbering import rank_rows

TOP_N = 10

# A parsed programme name (the first word) with at most this many contact hours across all years is treated as noise.
MIN_PROGRAMME_HOURS = 100


def rank_totals(
    totals: DataFrame,
    measure_col: str,
    label_col: str,
    partition_by: Sequence[str] = (),
    top_n: int = TOP_N,
) -> DataFrame:
    """Add `rank_no`, `position_no` and a `top_10` flag that includes ties at the cutoff."""
    ranked = rank_rows(totals, measure_col, label_col, partition_by)
    return ranked.select(
        *totals.columns,
        "rank_no",
        "position_no",
        (col("rank_no") <= top_n).alias("top_10")
    )


def rank_by_time(
    df: DataFrame,
    label_col: str,
    seconds_col: str,
    output_col: str,
    partition_by: Sequence[str] = (),
    above: float | None = None,
) -> DataFrame:
    """Rank each `label_col` value by the sum of `seconds_col`, returned in hours as `output_col`.

    If `above` is given, keep only totals greater than that many hours. Otherwise, keep non-zero totals.
    """
    totals = df.groupBy(*partition_by, label_col).agg(
        seconds_to_hours(F.sum(seconds_col)).alias(output_col)
    )
    filtered = totals.filter(
        totals[output_col] != 0 if above is None else totals[output_col] > above
    )
    return rank_totals(filtered, output_col, label_col, partition_by)


def rank_by_size(sessions: DataFrame) -> DataFrame:
    """Rank programmes by total class size; `strict_size` is null if any of the programme's sizes is missing."""
    totals = sessions.groupBy("programme").agg(
        F.sum("group_size").alias("total_size"),
        strict_sum("group_size").alias("strict_size"),
    )
    return rank_totals(totals.filter("total_size > 0"), "total_size", "programme")
