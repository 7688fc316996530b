"""Score how much each term discloses about protected entities, based on document-level co-occurrence.

A term t discloses PMI(c; t) = log(p(c | t) / p(c)) out of an entity c's information content, -log p(c).
Only the highest ratio per term is needed, so most (term, entity) pairs are never materialized:

- Entities that occur in the same set of documents form one *group*.
- Among entities that co-occur with a term in just one document, the rarest gives the highest score.
- A term that co-occurs with a group more than once must also do so outside the group's largest
  document, its *anchor*. The anchor is only checked for terms found in those other documents.

A directory listing many people therefore costs O(words) rather than O(words * people).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, log, split, try_divide

from slotstar.operators.joins import find_hot_keys, null_safe_join, salted_join
from slotstar.session import pin

# A document's distinct terms are stored as one delimited string, which is far smaller than an array.
TERM_SEPARATOR = "\t"


def explode_terms() -> Column:
    return explode(split("terms", TERM_SEPARATOR)).alias("term")


def _build_entity_groups(entity_docs_df: DataFrame) -> DataFrame:
    """Return one row per entity `group` and `document`, with the group's document count (`documents`) and `anchor`."""
    mentions_df = entity_docs_df.selectExpr(
        "document", "octet_length(terms) AS size", "entities"
    )
    mentions_df = mentions_df.select(
        "document", "size", explode("entities").alias("entity")
    )
    entity_stats_df = mentions_df.groupBy("entity").agg(
        expr("bit_xor(document) AS group"),
        expr("count(*) AS documents"),
        expr("max_by(document, struct(size, document)) AS anchor"),
    )
    enriched_df = salted_join(
        mentions_df, entity_stats_df, ["entity"], find_hot_keys(mentions_df, ["entity"])
    )
    return pin(
        enriched_df.select("group", "documents", "anchor", "document").distinct()
    )


def _count_co_occurrences(entity_docs_df: DataFrame) -> DataFrame:
    """Return rows of a `term`, its co-occurrence count with an entity (`together`) and that entity's `documents` count.

    The highest-scoring pair for each term is always included, and no row overestimates a pair's score.
    """
    groups_df = _build_entity_groups(entity_docs_df)
    terms_df = entity_docs_df.select("document", "terms")
    min_frequency_df = groups_df.groupBy("document").agg(
        F.min("documents").alias("documents")
    )
    single_doc_df = terms_df.join(min_frequency_df, "document").select(
        explode_terms(), lit(1).alias("together"), "documents"
    )

    non_anchor_df = groups_df.filter("document <> anchor")
    pairs_df = null_safe_join(non_anchor_df, terms_df, ["document"]).select(
        "group", "documents", "anchor", explode_terms()
    )
    anchors_df = terms_df.withColumnRenamed("document", "anchor").join(
        non_anchor_df.select("anchor").distinct(), "anchor"
    )
    anchor_terms_df = anchors_df.select("anchor", explode_terms(), lit(1).alias("more"))
    pair_counts_df = (
        pairs_df.groupBy(*pairs_df.columns)
        .count()
        .join(anchor_terms_df, ["anchor", "term"], "left")
    )
    multi_doc_df = pair_counts_df.selectExpr(
        "term", "count + coalesce(more, 0) AS together", "documents"
    )
    return (
        single_doc_df.unionByName(multi_doc_df)
        .groupBy("term", "together")
        .agg(F.min("documents").alias("documents"))
    )


def compute_disclosure_scores(profiles_df: DataFrame) -> DataFrame:
    """Compute the maximum `disclosure` score (at most 1) for each `term` that co-occurs with an entity.

    `elsewhere` is true if the term also appears in a document without entities.

    Each profile holds a text hash (`document`), its distinct `entities` and its distinct `terms`. Documents
    with entities are deduplicated by hash, so copies add no evidence. An entity mentioned in every
    document has zero information content, so no term discloses it.
    """
    entity_docs_df = pin(
        profiles_df.filter("size(entities) > 0").dropDuplicates(["document"])
    )
    corpus_df = profiles_df.filter("size(entities) = 0").unionByName(entity_docs_df)
    terms_df = corpus_df.selectExpr("size(entities) = 0 AS elsewhere", "terms").select(
        "elsewhere", explode_terms()
    )
    term_stats_df = terms_df.groupBy("term").agg(
        count("*").alias("holders"), F.max("elsewhere").alias("elsewhere")
    )

    posterior = expr("together / holders")
    prior = try_divide("documents", lit(corpus_df.count()))
    disclosure = F.max(1 - try_divide(log(posterior), log(prior))).alias("disclosure")
    return (
        _count_co_occurrences(entity_docs_df)
        .join(term_stats_df, "term")
        .groupBy("term", "elsewhere")
        .agg(disclosure)
    )
