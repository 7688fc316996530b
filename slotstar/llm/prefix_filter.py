"""Prefix filtering for documents that share boilerplate (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Order all shingles globally, rarest first. A set of n shingles shares at least t * n of them with any set whose
similarity to it is at least t, so their first shared shingle is among the first n - t * n + 1 of each. If that
prefix contains only rare shingles, the document can only match the few documents that contain one of them.

Positional filtering prunes further (Xiao, Wang, Lin and Yu, WWW 2008). Sets of n and m shingles must share
t * (n + m) / (1 + t). If the first set has only r shingles from the first shared one onwards, then m is at most
r * (1 + t) / t - n, called that shingle's *reach*. A shingle therefore cannot be the first one shared if its reach
in each set is below that set's size. For most pages built from one template, this rules out every non-unique shingle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from slotstar.llm.batches import to_list_array, make_text_udf
from slotstar.llm.lsh_forest import Forest
from slotstar.llm.minhash import ShingleSets
from slotstar.operators.numbering import top_n_per_group

# Prevents floating-point error from flooring an exact integer reach to the integer below.
_ROUNDING_TOLERANCE = 1e-6


def _hash_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingle_sets = ShingleSets.of(texts, width)
    return to_list_array(shingle_sets.values.view(np.int64), shingle_sets.sizes)


def _find_rare_shingles(docs: DataFrame, width: int, max_doc_freq: int) -> DataFrame:
    """Return one row per `doc_id` and `shingle` whose document frequency (`holders`) is at most `max_doc_freq`.

    `max_doc_freq + 1` documents prove that a shingle is common, so no task shuffles more rows than that per shingle.
    """
    shingle_udf = make_text_udf(partial(_hash_shingles, width), "array<bigint>")
    doc_shingles = docs.select("doc_id", explode(shingle_udf("text")).alias("shingle"))
    capped_postings = top_n_per_group(
        doc_shingles,
        ["shingle"],
        "doc_id",
        max_doc_freq + 1,
        "holders",
        few_groups=False,
    )
    with_doc_freq = capped_postings.withColumn(
        "holders", F.max("holders").over(Window.partitionBy("shingle"))
    )
    return with_doc_freq.filter(col("holders") <= max_doc_freq)


def find_rare_prefixes(docs: DataFrame, forest: Forest, max_doc_freq: int) -> DataFrame:
    """Find the rare shingles in each prefix, given rows with a unique `doc_id`, `text` and `size` in shingles.

    A shingle is rare if it occurs in at most `max_doc_freq` documents. `shared` lists the rare prefix shingles
    that also occur in another document, and a document is `distinctive` if its entire prefix is rare. `reaches`
    holds the reach of each listed shingle, and `reach` that of the first common shingle. The `shared` lists of
    two similar documents intersect if either is distinctive or has a `reach` below the other's `size`.
    """
    shared_entry = when(col("holders") > 1, struct("holders", "shingle"))
    aggregations = count_if(col("holders") == 1).alias("private"), sort_array(
        collect_list(shared_entry)
    ).alias("ranked")
    rare_shingles = (
        _find_rare_shingles(docs, forest.shingle_words, max_doc_freq)
        .groupBy("doc_id")
        .agg(*aggregations)
    )

    prefix_length = col("size") - floor(col("size") * forest.threshold) + 1
    remaining_length = greatest(prefix_length - col("private"), lit(0)).cast("int")
    shared = F.slice("ranked.shingle", 1, remaining_length)
    is_distinctive = coalesce(array_size("ranked") >= remaining_length, lit(False))

    def compute_reach(offset: Column) -> Column:
        return floor(
            (col("size") - offset) * (1 + 1 / forest.threshold) + _ROUNDING_TOLERANCE
        ) - col("size")

    reaches = transform(shared, lambda _, index: compute_reach(col("private") + index))
    reach = compute_reach(coalesce(col("private") + array_size("ranked"), lit(0)))
    prefix_columns = {
        "shared": shared,
        "distinctive": is_distinctive,
        "reaches": reaches,
        "reach": reach,
    }
    return (
        docs.select("doc_id", "size")
        .join(rare_shingles, "doc_id", "left")
        .withColumns(prefix_columns)
        .drop("private", "ranked")
    )
