"""Rule violation rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from slotstar.functions.numeric import percentage


def violation_rates(
    df: DataFrame,
    rules: Mapping[str, Column | str],
    per: tuple[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per rule with `kpi`, `violations`, `total` and `percentage`, computed in a single pass.

    A rule is a boolean column: true if violated, false if satisfied and null if not applicable.
    `per` is an optional (column, values) pair; rates are computed separately for each listed value.
    Every rule and value gets an output row, even if no input rows apply.
    """

    def count_violations(kpi: str, is_violation: Column, *labels: Column) -> Column:
        violations = count_if(is_violation).alias("violations")
        total = count(is_violation).alias("total")
        return struct(*labels, lit(kpi).alias("kpi"), violations, total)

    flags = {
        kpi: col(rule) if isinstance(rule, str) else rule for kpi, rule in rules.items()
    }
    if per is None:
        agg_exprs = [
            count_violations(kpi, is_violation) for kpi, is_violation in flags.items()
        ]
    else:
        column, values = per
        agg_exprs = [
            count_violations(
                kpi, when(col(column) == value, is_violation), lit(value).alias(column)
            )
            for value in values
            for kpi, is_violation in flags.items()
        ]
    counts = df.agg(array(*agg_exprs).alias("tallies")).select(inline("tallies"))
    return counts.withColumn("percentage", percentage("violations", "total"))
