"""A keyed, merge-on-read Parquet table that supports batch upserts.

Each batch writes only its changed rows to a new folder, and reads return the latest row per key.
Committed data is immutable, so a job that is interrupted at any point leaves the table as of its
last committed batch. Only one writer at a time is supported.

    <path>/changes/<version>-<batch digest>/part_no=<n>/    rows inserted or updated by one batch
    <path>/snapshots/<version>/part_no=<n>/                 the newest layers of a partition, compacted

Size-tiered compaction keeps reads fast. An older layer is included only once the newer ones total a significant
fraction of its size, so over n batches a row is rewritten about log n times, and most of a large table only rarely.
"""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from slotstar.operators.dedup import keep_first
from slotstar.operators.joins import null_safe_join
from slotstar.sources import filesystem
from slotstar.sources.inline import inline_table

LAYERS_PER_PARTITION = 16

# Compaction skips a layer while it is more than this many times the size of all newer layers combined.
_SIZE_RATIO = 2

# Snapshot metadata: the first version replaced in each partition. Without it, a snapshot replaces all earlier versions.
_SINCE_FILE = "_since.json"


def _hash_batch_name(batch_name: str) -> str:
    """Return a path-safe hash of the batch name."""
    return hashlib.sha256(batch_name.encode()).hexdigest()[:16]


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Given layer sizes, oldest first, return the index of the first layer to compact, or `len(sizes)` if none."""
    return next(
        (
            i
            for i, size in enumerate(sizes)
            if size <= _SIZE_RATIO * sum(sizes[i + 1 :])
        ),
        len(sizes),
    )


class _Layer(NamedTuple):
    """A committed change or snapshot folder. `partitions` maps each partition to the first version it covers."""

    version: int
    is_snapshot: bool
    folder: str
    partitions: Mapping[int, int]


# The layer folders of one partition, oldest first, keyed by the first version that each covers.
_LayerStack = dict[int, str]


class UpsertTable:
    """A keyed table at `path`, empty if nothing is stored there. Keys are compared with null-safe equality.

    `partition_expr` must be a non-null integer derived from the keys, with at most a few thousand distinct values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | int = 0,
        layers_per_partition: int = LAYERS_PER_PARTITION,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._partition = lit(partition_expr)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layers_per_partition = layers_per_partition
        layer_roots = (f"{path}/changes", f"{path}/snapshots")
        folders = (
            f"{root}/{name}"
            for root in layer_roots
            for name in filesystem.list_subfolders(spark, root)
        )
        self._layers = sorted(
            self._layer(folder)
            for folder in folders
            if filesystem.is_committed(spark, folder)
        )

    def _layer(self, folder: str) -> _Layer:
        *_, parent, name = folder.split("/")
        version, is_snapshot, metadata = (
            int(name.partition("-")[0]),
            parent == "snapshots",
            {},
        )
        if is_snapshot and filesystem.exists(self._spark, f"{folder}/{_SINCE_FILE}"):
            metadata = json.loads(
                filesystem.read_text(self._spark, f"{folder}/{_SINCE_FILE}")
            )
        partitions = (
            subfolder.removeprefix("part_no=")
            for subfolder in filesystem.list_subfolders(self._spark, folder)
        )
        start_versions = {
            int(partition): metadata.get(partition, 0) if is_snapshot else version
            for partition in partitions
        }
        return _Layer(version, is_snapshot, folder, start_versions)

    def _write(
        self,
        name: str,
        version: int,
        df: DataFrame,
        start_versions: Mapping[int, int] | None = None,
    ) -> None:
        folder = f"{self._path}/{name}"
        versioned_df = df.withColumns(
            {"version_no": lit(version), "part_no": self._partition}
        )
        versioned_df.hint("rebalance", "part_no").write.parquet(
            folder, "overwrite", "part_no"
        )
        if start_versions:
            filesystem.write_text(
                self._spark, f"{folder}/{_SINCE_FILE}", json.dumps(start_versions)
            )
        filesystem.commit(self._spark, folder)
        self._layers.append(self._layer(folder))

    def _folders_by_partition(self, version: int) -> dict[int, _LayerStack]:
        """Return each partition's layer folders as of `version`, excluding those superseded by a snapshot."""
        stacks = {}
        for layer in (layer for layer in self._layers if layer.version <= version):
            for partition, start_version in layer.partitions.items():
                older_layers = {
                    start: folder
                    for start, folder in stacks.get(partition, {}).items()
                    if start < start_version
                }
                stacks[partition] = {
                    **older_layers,
                    start_version: f"{layer.folder}/part_no={partition}",
                }
        return stacks

    def _compact(self, version: int) -> None:
        """Compact the newest layers of each partition that exceeds the layer limit."""
        to_compact = {}
        for partition, stack in self._folders_by_partition(version).items():
            if len(stack) > self._layers_per_partition:
                start = find_compaction_start(
                    [
                        filesystem.get_size_bytes(self._spark, folder)
                        for folder in stack.values()
                    ]
                )
                if layers := dict(list(stack.items())[start:]):
                    to_compact[partition] = layers
        if to_compact:
            start_versions = {
                partition: min(layers) for partition, layers in to_compact.items()
            }
            self._write(
                f"snapshots/{version:010d}",
                version,
                self._merge(to_compact.values()),
                start_versions,
            )

    def _merge(
        self, stacks: Iterable[_LayerStack | None], matching: DataFrame | None = None
    ) -> DataFrame:
        stacks = [stack for stack in stacks if stack]
        if not stacks:
            return inline_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("version_no", "integer")
        )
        df = reader.parquet(*(folder for stack in stacks for folder in stack.values()))
        if matching is not None:
            df = null_safe_join(df, matching, matching.columns, "semi")
        if max(map(len, stacks)) > 1:
            df = keep_first(
                df.withColumn("version_no", -df["version_no"]), self._keys, "version_no"
            )
        return df.select(*self._schema.names)

    @property
    def version(self) -> int:
        """The number of batches applied so far."""
        return self._layers[-1].version if self._layers else 0

    def version_of(self, batch_name: str) -> int | None:
        """Return the version created by the named batch, or None if it has not been applied."""
        return next(
            (
                layer.version
                for layer in self._layers
                if layer.folder.endswith(f"-{_hash_batch_name(batch_name)}")
            ),
            None,
        )

    def changes(
        self, versions: Sequence[int], schema: StructType | str | None = None
    ) -> DataFrame:
        """Return the unmerged rows written in `versions`. `schema` may include batch columns not in the table schema."""
        layers = [
            layer
            for layer in self._layers
            if layer.version in versions and not layer.is_snapshot
        ]
        reader = self._spark.read.schema(schema or self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(layer.folder for layer in layers))

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest.

        `matching` contains the key columns to filter on, including all those that determine the partition.
        Other partitions are pruned, and unmatched rows are dropped before the layers are merged.
        """
        stacks = self._folders_by_partition(
            self.version if version is None else version
        )
        if matching is None or not stacks:
            return self._merge(stacks.values())
        matched_partitions = matching.select(self._partition).distinct().collect()
        return self._merge(
            (stacks.get(partition) for (partition,) in matched_partitions), matching
        )

    def upsert(self, batch_name: str, df: DataFrame) -> int:
        """Upsert `df` (one row per key) unless the named batch was already applied, and return the batch's version."""
        if self.version_of(batch_name) is None:
            version = self.version + 1
            self._write(
                f"changes/{version:010d}-{_hash_batch_name(batch_name)}", version, df
            )
            self._compact(version)
        return self.version_of(batch_name)

    def superseded_snapshots(self) -> list[str]:
        """Return the snapshot folders superseded by a later snapshot. A retention job may delete them between runs."""
        in_use = {
            folder
            for stack in self._folders_by_partition(self.version).values()
            for folder in stack.values()
        }
        snapshots = (layer for layer in self._layers if layer.is_snapshot)
        return sorted(
            {
                f"{layer.folder}/part_no={partition}"
                for layer in snapshots
                for partition in layer.partitions
            }
            - in_use
        )
