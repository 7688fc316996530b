"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step every node merges into the neighbour with the lowest random priority. That removes a
fixed share of the linked nodes whatever the graph's shape, so even one long chain takes only a
logarithmic number of ever smaller steps. A hub costs a partial aggregate and a splittable join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from slotstar.operators.joins import null_safe_join
from slotstar.session import pin


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return pin(links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct())


def _choose_roots(links: DataFrame, step: int) -> DataFrame:
    """Map each linked `node` to the `root` that it merges into: a neighbour, or itself.

    Priorities hold for two steps, in which a star of any size collapses. The first two steps go by
    the nodes' own order, as links often point at the first node of their group already.
    """
    priority = f"struct(xxhash64({step // 2}, root), root)" if step > 1 else "root"
    candidates = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, root)")
    return candidates.groupBy("node").agg(expr(f"min_by(root, {priority}) AS root"))


def _relabel(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `column` by their roots; a node without one stays."""
    moves = roots.selectExpr(f"node AS {column}", "root AS _moved")
    return (
        null_safe_join(rows, moves, [column])
        .withColumn(column, coalesce("_moved", column))
        .drop("_moved")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of `links` (non-null columns `a` and `b`); a lone node links to itself.

    Returns each `node` with the first node of its component (`component`) and the component's `size`.
    """
    steps = []
    remaining = _deduplicate_edges(links)
    while not (steps and remaining.isEmpty()):
        steps.append(_choose_roots(remaining, len(steps)))
        remaining = _deduplicate_edges(
            _relabel(_relabel(remaining, "a", steps[-1]), "b", steps[-1]).filter(
                "a <> b"
            )
        )

    members = steps.pop()
    for earlier in reversed(steps):
        members = _relabel(earlier, "root", members)
    members = pin(members)
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return null_safe_join(members, components, ["root"]).drop("root")
