"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the input directory containing its auxiliary tables.
See each stage's operator for how it handles nulls, empty text and duplicate rows. All stages process
the full text, regardless of length. Input columns outside the `documents` schema are dropped
regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from slotstar import cli
from slotstar.llm import bpe
from slotstar.llm.bpe_model import default_tokenizer_file, load_model
from slotstar.llm.columns import with_struct_fields
from slotstar.llm.decontamination import find_contamination
from slotstar.llm.jaccard_join import drop_near_duplicates
from slotstar.llm.line_dedup import dedup_lines
from slotstar.llm.quality import evaluate_quality, learn_quality_rules
from slotstar.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from slotstar.sources.outputs import OutputFolder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the static quality rules or those learned from `labels`."""
    rules = learn_quality_rules(docs, LABELS.read(spark, sf_dir))
    return evaluate_quality(docs, rules).filter("kept").select(*DOCUMENTS.fields)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many documents, update `n_chars` and drop documents that become blank."""
    is_modified = col("n_dropped") > 0
    deduped_df = dedup_lines(docs).filter(~is_modified | col("text").rlike(r"\S"))
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENTS.fields)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENTS.fields))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with `benchmark`."""
    return (
        find_contamination(docs, BENCHMARK.read(spark, sf_dir))
        .filter("NOT contaminated")
        .select(*DOCUMENTS.fields)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token `ids`. `round_trips` is true if they decode to the text, treating null as empty."""
    model = load_model(default_tokenizer_file())
    check_exprs = (
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )
    return with_struct_fields(docs, bpe.round_trip("text", model)).selectExpr(
        "doc_id", "lang", "source", "ids", *check_exprs
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet under `output_dir` and reading it back."""
    output = OutputFolder(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.save(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(queries={"run": run})
