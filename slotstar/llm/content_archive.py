"""A content-addressed web archive that deduplicates payloads by SHA-256 and stores record headers separately."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from slotstar.llm.batches import CHUNK_BYTES, chunk_by_size
from slotstar.llm.bloom import might_contain_duplicate
from slotstar.llm.warc import header_field, build_revisit_head
from slotstar.operators.joins import null_safe_join
from slotstar.session import pin
from slotstar.sources import filesystem
from slotstar.sources.outputs import OutputFolder
from slotstar.sources.task_files import open_file

_HEADS_SCHEMA = (
    "entry bigint, record_no bigint, head binary, sha256 binary, size bigint"
)
_PAYLOADS_SCHEMA = "sha256 binary, payload binary"
_ROWS_PER_READ = 128


def _address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _validate_payload(payload_col: str, is_valid: Column, error_prefix: str) -> Column:
    error_message = concat(lit(f"{error_prefix}: "), F.hex("sha256"))
    return (
        when(is_valid, col(payload_col))
        .otherwise(raise_error(error_message))
        .alias("payload")
    )


def _read_payloads(path: str) -> Iterator[pa.Scalar]:
    with open_file(path) as source:
        for batch in pq.ParquetFile(source).iter_batches(
            _ROWS_PER_READ, columns=["payload"], use_threads=False
        ):
            yield from batch["payload"]


def _fetch_payloads(
    folder: str, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch payloads with one sequential scan per file.

    `requests` must be sorted by file name and row index. A request with no file name gets an empty payload.
    """
    current_file, last_row_index = None, -1
    for batch in (
        request_batch[chunk]
        for request_batch in requests
        for chunk in chunk_by_size(request_batch["size"].to_numpy(), CHUNK_BYTES)
    ):
        payloads = []
        for file_name, row_index in zip(
            batch["file_name"].to_pylist(), batch["row_index"].to_pylist()
        ):
            if file_name and file_name != current_file:
                current_file = file_name
                last_row_index = -1
                reader = _read_payloads(f"{folder}/{file_name}")
            if file_name and row_index != last_row_index:
                last_row_index, payload = (
                    row_index,
                    next(islice(reader, row_index - last_row_index - 1, None)).as_py(),
                )
            payloads.append(payload if file_name else b"")
        yield batch.select(["record_no", "head", "sha256"]).append_column(
            "payload", pa.array(payloads, pa.binary())
        )


class ContentArchive:
    """An archive stored in one folder as two Parquet tables, `heads` and `payloads`, with `sha256` as the join key."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = OutputFolder(spark, folder)

    def store(self, records_df: DataFrame) -> None:
        """Overwrite the archive with the given records (`record_no`, `head`, `payload`), ignoring other columns.

        Only payloads with a possibly duplicated digest are shuffled, and those sharing a digest are checked
        for byte equality. Null payloads are stored as empty, and large payloads are stored as a single
        value without splitting. Duplicate rows are kept as separate records.
        """
        payload = coalesce("payload", lit(b""))
        record_no = col("record_no").cast("bigint")
        hashed_df = records_df.select(
            record_no,
            "head",
            _address(payload).alias("sha256"),
            payload.alias("payload"),
        )
        entries_df = hashed_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS entry",
            "bigint(length(payload)) AS size",
        )
        maybe_duplicate = might_contain_duplicate(
            self._tables.save("heads", entries_df.drop("payload")), "sha256"
        )

        payloads_df = hashed_df.select("sha256", "payload")
        min_max_aggs = F.min("payload").alias("lowest"), F.max("payload").alias(
            "highest"
        )
        validated_payload = _validate_payload(
            "lowest",
            col("lowest") == col("highest"),
            "Different payloads have one digest",
        )
        deduplicated_df = (
            payloads_df.filter(maybe_duplicate)
            .groupBy("sha256")
            .agg(*min_max_aggs)
            .select("sha256", validated_payload)
        )
        distinct_df = payloads_df.filter(~maybe_duplicate).unionByName(deduplicated_df)
        distinct_df.write.parquet(
            self._tables.path("payloads"), mode="overwrite", compression="zstd"
        )

    def payloads(self) -> DataFrame:
        return self._tables.read("payloads", _PAYLOADS_SCHEMA)

    def _with_payloads(self, heads_df: DataFrame) -> DataFrame:
        """Join headers to their payload locations, then fetch and validate the payloads without shuffling them."""
        payloads_df = self.payloads()
        sort_cols = ["file_name", "row_index", "entry"]
        locations_df = heads_df.join(
            payloads_df.select("sha256", "_metadata.file_name", "_metadata.row_index"),
            "sha256",
            "left",
        )
        requests_df = pin(
            locations_df.withColumn(
                "file_name", when(col("size") > 0, col("file_name"))
            )
        )
        sorted_df = requests_df.repartitionByRange(
            len(payloads_df.inputFiles()) or 1, *sort_cols
        ).sortWithinPartitions(*sort_cols)

        folder = filesystem.qualify_path(
            heads_df.sparkSession, self._tables.path("payloads")
        )
        fetched_df = sorted_df.mapInArrow(
            partial(_fetch_payloads, folder),
            f"record_no bigint, head binary, {_PAYLOADS_SCHEMA}",
        )
        validated_payload = _validate_payload(
            "payload",
            _address("payload") == col("sha256"),
            "A payload is missing or damaged",
        )
        return fetched_df.select("record_no", "head", validated_payload)

    def records(self) -> DataFrame:
        """Return the stored records byte for byte. The job fails if a payload does not match its digest."""
        return self._with_payloads(self._tables.read("heads", _HEADS_SCHEMA))

    def deduplicated_records(self) -> DataFrame:
        """Return the records, keeping each response payload only in the response with the largest `record_no`.

        The other responses become revisit records that refer to it and have no payload. A null `record_no`
        sorts lowest, and ties are broken by the largest `head`. Other record types are unchanged.
        """
        heads_df = self._tables.read("heads", _HEADS_SCHEMA)
        is_response = header_field("head", "WARC-Type").eqNullSafe("response")
        latest_record = F.max(struct("record_no", "head", "entry")).alias("original")
        originals_df = (
            heads_df.filter(is_response)
            .groupBy("sha256")
            .agg(latest_record, count("*").alias("copies"))
        )
        joined_df = pin(
            null_safe_join(heads_df, originals_df.filter("copies > 1"), ["sha256"])
        )

        is_revisit = coalesce(
            is_response & (col("entry") != col("original.entry")), lit(False)
        )
        revisit_head = build_revisit_head("head", "original.head").alias("head")
        revisits_df = joined_df.filter(is_revisit).select(
            "record_no", revisit_head, lit(b"").alias("payload")
        )
        return self._with_payloads(
            joined_df.filter(~is_revisit).select(*heads_df.columns)
        ).unionByName(revisits_df)
