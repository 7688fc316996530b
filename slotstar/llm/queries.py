"""One report per operator, over a directory of corpus tables. Texts and ids are summarised as counts and digests."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    try_sum,
)

from slotstar.llm import bpe, warc
from slotstar.llm.bpe_model import default_tokenizer_file, load_model
from slotstar.llm.columns import null_to_empty, with_struct_fields
from slotstar.llm.content_archive import ContentArchive
from slotstar.llm.decontamination import find_contamination
from slotstar.llm.identifiers import IDENTIFIERS
from slotstar.llm.jaccard_join import jaccard_join
from slotstar.llm.license_rules import RULES
from slotstar.llm.licenses import scan_licenses
from slotstar.llm.line_dedup import dedup_lines
from slotstar.llm.list_digests import compute_list_digests
from slotstar.llm.lsh_forest import Forest
from slotstar.llm.pii import TERM_KIND, sanitise
from slotstar.llm.prefix_trie import PrefixTrie, build_prefix_trie
from slotstar.llm.quality import evaluate_quality, learn_quality_rules
from slotstar.llm.sharding import shuffle_into_shards
from slotstar.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from slotstar.llm.token_files import read_token_files, write_token_files
from slotstar.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls
from slotstar.llm.vector_codes import Quantisation, train_codebooks
from slotstar.operators.joins import find_hot_keys, salted_join
from slotstar.session import pin
from slotstar.sources.inline import inline_table
from slotstar.sources.outputs import OutputFolder

# Licence names that are reported wherever they occur, even inside a longer notice.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _concat_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licences each document mentions and the positions of the three most common licence names."""
    base_rule_ids = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    return scan_licenses(DOCUMENTS.read(spark, input_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        _concat_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _concat_sorted_distinct(concat(base_matches["label"], "labels")).alias(
            "labels"
        ),
        "score",
    )


def near_duplicate_classes(
    spark: SparkSession, input_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(DOCUMENTS.read(spark, input_dir), forest)


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = DOCUMENTS.read(spark, input_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, LABELS.read(spark, input_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "reason")


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, input_dir), BENCHMARK.read(spark, input_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
        "longest_match",
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    model = load_model(tokenizer_file or default_tokenizer_file())
    encoded = with_struct_fields(
        DOCUMENTS.read(spark, input_dir), bpe.round_trip("text", model, packed=True)
    )
    digests = (f"sha2({name}, 256) AS {name}_sha256" for name in ("ids", "decoded"))
    return encoded.selectExpr("doc_id", "length(ids) div 4 AS n_tokens", *digests)


def token_file_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = "",
    end_id: int = 0,
) -> DataFrame:
    """Write all documents as Arrow token files, then read back each document's offset, length and checksum."""
    token_dir = OutputFolder(spark, output_dir).path("tokens")
    write_token_files(
        DOCUMENTS.read(spark, input_dir),
        token_dir,
        tokenizer_file or default_tokenizer_file(),
        end_id,
    )
    stored_tokens = read_token_files(spark, token_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's spans of identifiers, secrets and terms that could re-identify their owners."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [kind.name for kind in IDENTIFIERS]
    return sanitise(DOCUMENTS.read(spark, input_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(filter_spans(TERM_KIND)))
        .cast("bigint")
        .alias("n_private"),
        sha2(null_to_empty("sanitised"), 256).alias("sanitised_sha256"),
    )


def web_archive_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export deduplicated WARC files, and list the records read back."""
    output = OutputFolder(spark, output_dir)
    archive = ContentArchive(spark, output.path("archive"))
    archive.store(warc.build_page_records(PAGES.read(spark, input_dir)))
    exported = warc.write_warc(archive.deduplicated_records(), output.path("warc"))

    header_fields = {
        "page_id": warc.PAGE_ID_FIELD,
        "record_type": "WARC-Type",
        "id": "WARC-Record-ID",
        "to": "WARC-Refers-To",
    }
    record_metadata = warc.read_warc(exported).select(
        *(
            warc.header_field("head", field).alias(name)
            for name, field in header_fields.items()
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
    )
    records = output.save("warc_index", record_metadata)
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "id AS source", "page_id AS source_page", "payload_bytes", "payload_digest"
    )
    with_source = records.selectExpr(
        "page_id", "record_type", "coalesce(to, id) AS source"
    )
    resolved = with_source.join(payloads, "source", "left")
    refers_to = "bigint(if(record_type = 'revisit', source_page, NULL)) AS refers_to"
    return resolved.selectExpr(
        "bigint(page_id)", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, rules_file: str = ""
) -> DataFrame:
    """Allow or block each page's URL, using the built-in rules or a CSV file of host, path and verdict."""
    schema = "host string, path string, verdict string"
    rules = (
        spark.read.csv(rules_file, schema)
        if rules_file
        else inline_table(spark, URL_RULES, schema)
    )
    index = build_rule_index(rules, OutputFolder(spark).path("url_rules"))
    return classify_urls(PAGES.read(spark, input_dir), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def shared_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many lines cross-document deduplication drops per document, and a digest of the remaining text."""
    deduplicated = dedup_lines(DOCUMENTS.read(spark, input_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and a digest of the ids of the conversations that end there."""
    digests = compute_list_digests(trie.ends, "node_id", "conv_id")
    ends_digest = coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256")
    count_columns = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie.nodes.join(digests, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *count_columns, ends_digest
    )


def shared_prefix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every conversation prefix and the tokens saved by computing it only once."""
    return describe_trie(build_prefix_trie(CONVERSATIONS.read(spark, input_dir)))


def shard_assignment(
    spark: SparkSession, input_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards of equal row counts, returning each document's position, size and checksum."""
    text = null_to_empty("text")
    return shuffle_into_shards(DOCUMENTS.read(spark, input_dir), shards, seed).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # Changing the shard count produces a new shuffle, so the assignment after adding shards is unknown.
        lit(None).cast("int").alias("grown_shard"),
    )


def vector_code_report(
    spark: SparkSession, input_dir: str, quantisation: Quantisation = Quantisation()
) -> DataFrame:
    """Report each valid embedding's code and squared error, its label's total error, and a digest of the codebooks."""
    vectors = EMBEDDINGS.read(spark, input_dir)
    codebooks = train_codebooks(vectors, quantisation)
    encoded = pin(
        codebooks.compress(vectors).filter("code IS NOT NULL").drop("embedding")
    )
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return salted_join(
        encoded, label_errors, ["label"], find_hot_keys(encoded, ["label"])
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )
