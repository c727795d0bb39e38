"""Spark utilities for multi-step jobs: shared scratch storage, lineage truncation and size-checked broadcasts."""

import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, reduce, wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetplace.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000

_log = logging.getLogger(__name__)
# Scratch folders created so far by the innermost active ``releases_scratch`` call.
_pending_cleanup: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "to_release", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetplace-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is removed when the application exits."""
    folder = _create_fresh_folder(spark)
    folder.remove_at_exit()
    return folder.path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new scratch folder for a dry run."""
    if not output_dir:
        _log.info(
            "No output folder was given: what this job stores is removed when the application ends."
        )
    return output_dir or create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, truncating the lineage.

    Unlike a cache, the table survives executor loss. It also gives Spark accurate size statistics, so
    downstream joins broadcast it only if it is actually small.
    """
    return _write_and_reopen(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that removes the table on exit."""
    folder = _create_fresh_folder(rows.sparkSession)
    try:
        yield _write_and_reopen(rows, folder.path, partition_by)
    finally:
        folder.remove()


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and then remove its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        scratch_folders: list[TemporaryFolder] = []
        token = _pending_cleanup.set(scratch_folders)
        try:
            result = operator(*args, **kwargs)
        finally:
            _pending_cleanup.reset(token)
        materialized_df = materialize(result)
        for folder in scratch_folders:
            folder.remove()
        return materialized_df

    return wrapper


class RollingTable:
    """A materialized table that is replaced on each iteration of a loop. Only the latest version is retained."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the current version, and then remove that version."""
        previous_folder, self._folder = self._folder, _create_fresh_folder(
            rows.sparkSession
        )
        self._folder.remove_at_exit()
        materialized_df = _write_and_reopen(rows, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows; otherwise return it unchanged.

    Intended for per-region aggregates of large tables. Spark estimates their size from their input, and
    would otherwise shuffle the other side of the join on the low-cardinality region key.
    """
    head = rows.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(head))
        if head.num_rows <= max_rows
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def parallelism(spark: SparkSession) -> int:
    """Return a partition count high enough to use all cores and keep shuffle partitions small."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all cores before a step that is expensive relative to its input size."""
    return rows.repartition(parallelism(rows.sparkSession), *keys)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once per row.

    Catalyst inlines a regular column's expression into every filter or lambda that references it. It does not
    inline through a generator, so generator output columns are computed once per row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(values)),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_fresh_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), "fleetplace")
    if (scratch_folders := _pending_cleanup.get()) is not None:
        scratch_folders.append(folder)
    return folder


def _write_and_reopen(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
