"""Versioned Parquet tables with atomic merges.

Spark cannot overwrite Parquet files while reading them, and an interrupted overwrite loses data. Each write
therefore goes to a new folder and is committed by publishing a small JSON manifest listing the table's folders.
Readers see the previous version until the manifest appears. Concurrency is optimistic: if two writes start from
the same version, the second one to commit fails.

Updates to date-based tables affect only a few partitions, which ``PartitionedTable`` rewrites (copy-on-write).
Updates to service-keyed tables are spread across the table, so ``LayeredTable`` appends them (merge-on-read).
"""

from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetplace.runtime import create_small_df
from fleetplace.sources.files import Folder, TemporaryFolder

_PARTITION = "part"
# Number of similarly sized layers that triggers a compaction.
_LAYERS_PER_MERGE = 4

Combine = Callable[[DataFrame, DataFrame], DataFrame]
Summarize = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folder of each partition or layer, and the ID of the last committed micro-batch."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    last_batch: int = -1

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch is already committed. Always False for writes without a batch ID."""
        return batch_id is not None and batch_id <= self.last_batch


class VersionedTable:
    """Base class for Parquet tables with atomic commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._log = Folder(spark, f"{path}/versions")
        manifest_names = self._log.names("*.json")
        self._known = (
            Version(**self._log.read_json(manifest_names[-1]))
            if manifest_names
            else Version()
        )
        self._written: list[TemporaryFolder] = []

    @property
    def version(self) -> Version:
        """The latest committed version. Version 0 is the empty table."""
        while self._log.contains(next_manifest := _log_name(self._known.number + 1)):
            self._known = Version(**self._log.read_json(next_manifest))
        return self._known

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version.number > 0

    def superseded_folders(self) -> list[str]:
        """List folders used only by older versions, for a retention job. A run cleans up only its own writes."""
        current = self.version
        old_manifests = (
            self._log.read_json(_log_name(number))
            for number in range(1, current.number)
        )
        old_folders = {
            name for manifest in old_manifests for name in manifest["folders"].values()
        }
        stale = old_folders.intersection(
            Folder(self._spark, self._path).names()
        ).difference(current.folders.values())
        return [f"{self._path}/{name}" for name in sorted(stale)]

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{name}" for name in folders)
        )

    def _next_folder(self, previous: Version) -> TemporaryFolder:
        self._written.append(
            TemporaryFolder(self._spark, self._path, f"v{previous.number + 1}")
        )
        return self._written[-1]

    def _publish(
        self, previous: Version, folders: dict[str, str], batch_id: int | None
    ) -> None:
        """Commit the next version, then delete folders this instance wrote that the last two versions do not use."""
        current = Version(
            previous.number + 1,
            folders,
            previous.last_batch if batch_id is None else batch_id,
        )
        self._log.publish_json(_log_name(current.number), asdict(current))
        in_use = {*previous.folders.values(), *folders.values()}
        for folder in self._written:
            if folder.name not in in_use:
                folder.remove()
        self._written = [folder for folder in self._written if folder.name in in_use]


class PartitionedTable(VersionedTable):
    """A copy-on-write table whose merges read and rewrite only the affected partitions.

    ``partition_expr`` is a date or integer expression over the table's columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_expr: Column,
    ):
        super().__init__(spark, path, schema)
        self._partition = F.coalesce(partition_expr.cast("string"), F.lit("null"))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        folders = self.version.folders
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        return self._open(
            [f"{folders[name]}/{_PARTITION}={name}" for name in sorted(selected)]
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        previous = self.version
        self.rewrite(previous, df, set(previous.folders), None)

    def merge(
        self, updates_df: DataFrame, merge_fn: Combine, batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(their existing rows, updates_df)``.

        ``updates_df`` is evaluated more than once. Micro-batches that are already committed are skipped.
        """
        previous = self.version
        if not previous.includes(batch_id) and (
            affected_partitions := self.partitions_of(updates_df)
        ):
            self.rewrite(
                previous,
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
                batch_id,
            )

    def accumulate(
        self, df: DataFrame, agg_fn: Summarize, batch_id: int | None = None
    ) -> None:
        """Merge raw rows into the stored aggregates. ``agg_fn`` must be able to re-aggregate its own output."""
        self.merge(
            df,
            lambda existing_df, new_df: agg_fn(
                existing_df.select(*df.columns).union(new_df)
            ),
            batch_id,
        )

    def rewrite(
        self,
        previous: Version,
        df: DataFrame,
        replaced_partitions: set[str],
        batch_id: int | None,
    ) -> None:
        """Commit a new version on top of ``previous``, overwriting ``replaced_partitions`` with ``df``."""
        folder = self._next_folder(previous)
        partitioned_df = df.select(
            *self._schema.names, self._partition.alias(_PARTITION)
        )
        partitioned_df.hint("rebalance", _PARTITION).write.parquet(
            folder.path, "append", _PARTITION
        )

        unchanged = {
            name: location
            for name, location in previous.folders.items()
            if name not in replaced_partitions
        }
        written = {
            name.partition("=")[2]: folder.name
            for name in folder.names(f"{_PARTITION}=*")
        }
        if conflicts := unchanged.keys() & written.keys():
            raise ValueError(
                f"A merge put rows into partitions that it had not read: {sorted(conflicts)}"
            )
        self._publish(previous, unchanged | written, batch_id)


class LayeredTable(VersionedTable):
    """A merge-on-read aggregate table where each write appends its partial aggregates as a new layer.

    ``agg_fn`` must be associative and able to re-aggregate its own output. Size-tiered compaction keeps both the
    number of layers and the write amplification logarithmic in the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        agg_fn: Summarize,
    ):
        super().__init__(spark, path, schema)
        self._summarize = agg_fn

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the keys in ``keys_df`` before the aggregation shuffle."""
        layers = list(self.version.folders.values())
        df = (
            self._open(layers)
            if keys_df is None
            else self._open(layers).join(keys_df, keys_df.columns, "semi")
        )
        return (
            self._summarize(df).select(*self._schema.names) if len(layers) > 1 else df
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with the aggregates of ``df``."""
        self._write_layer(self.version, df, [], None)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Add ``df`` to the aggregates, unless micro-batch ``batch_id`` is already committed."""
        previous = self.version
        if previous.includes(batch_id):
            return
        layers = list(previous.folders.values())
        sizes = [Folder(self._spark, f"{self._path}/{name}").size() for name in layers]
        compaction_starts = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i:]) >= _LAYERS_PER_MERGE * size
        )
        if layers_to_compact := layers[next(compaction_starts, len(layers)) :]:
            df = df.unionByName(self._open(layers_to_compact))
        self._write_layer(
            previous, df, layers[: len(layers) - len(layers_to_compact)], batch_id
        )

    def _write_layer(
        self,
        previous: Version,
        df: DataFrame,
        base_layers: list[str],
        batch_id: int | None,
    ) -> None:
        folder = self._next_folder(previous)
        self._summarize(df).select(*self._schema.names).write.parquet(
            folder.path, "append"
        )
        self._publish(
            previous,
            {str(i): name for i, name in enumerate([*base_layers, folder.name])},
            batch_id,
        )


class KeyedTable(LayeredTable):
    """A layered table with upsert semantics, keeping the most recently written row for each ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        def get_latest_per_key(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(key)
                .agg(F.max_by(F.struct(*df.columns), "added_in").alias("row"))
                .select("row.*")
            )

        super().__init__(
            spark, path, f"{schema.toDDL()}, added_in bigint", get_latest_per_key
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return super().read(keys_df).drop("added_in")

    def replace(self, df: DataFrame) -> None:
        super().replace(self._stamped(df))

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        super().add(self._stamped(df), batch_id)

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("added_in", F.lit(self.version.number + 1).cast("long"))


def _log_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
