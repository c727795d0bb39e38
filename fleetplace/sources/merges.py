"""Merge a delivery into stored tables. An interrupted merge is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.calendar import day_of
from fleetplace.operators.skew import Salting
from fleetplace.runtime import materialize
from fleetplace.schemas import PLACEMENT_KEY, SERVICE_PLACEMENT, SERVICES
from fleetplace.sources.delivery import parse_valid_rows, get_latest_per_key
from fleetplace.sources.versioned import KeyedTable, PartitionedTable


def stored_catalog(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the service catalog table stored in ``folder``."""
    return KeyedTable(spark, f"{folder}/catalog", SERVICES, "service_id")


def stored_history(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the placement history table stored in ``folder``, partitioned by day."""
    return PartitionedTable(
        spark, f"{folder}/placement_history", SERVICE_PLACEMENT, day_of()
    )


def upsert_catalog(catalog: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert delivered services into the catalog. Incoming nulls overwrite stored values, and no rows are deleted.

    Only changed services are written. Returns the full updated catalog, with ``status`` set to inserted,
    updated or unchanged.
    """
    service_struct = F.struct(*SERVICES.names)
    incoming_df = materialize(
        get_latest_per_key(parse_valid_rows(lines, "services"), ["service_id"])
    )
    existing_df = catalog.read(incoming_df.select("service_id")).select(
        "service_id", service_struct.alias("stored")
    )
    changes_df = materialize(
        incoming_df.join(existing_df, "service_id", "left")
        .filter(~service_struct.eqNullSafe(F.col("stored")))
        .withColumn(
            "status", F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        )
        .drop("stored")
    )
    if not changes_df.isEmpty():
        catalog.add(changes_df.drop("status"))
    statuses_df = changes_df.select("service_id", "status")
    return (
        catalog.read()
        .join(statuses_df, "service_id", "left")
        .fillna("unchanged", "status")
    )


def merge_corrections(history: PartitionedTable, lines: DataFrame) -> DataFrame:
    """Upsert delivered placement records, replacing all stored rows with the same service, region and timestamp.

    Only the affected day partitions are rewritten. Returns the full updated history, with
    ``origin`` set to inserted, replaced or stored.
    """
    corrections_df = materialize(
        get_latest_per_key(parse_valid_rows(lines, "service_placement"), PLACEMENT_KEY)
    )
    existing_keys_df = (
        history.read(history.partitions_of(corrections_df))
        .select(*PLACEMENT_KEY)
        .distinct()
    )
    origins_df = materialize(
        corrections_df.select(*PLACEMENT_KEY)
        .join(
            existing_keys_df.withColumn("origin", F.lit("replaced")),
            PLACEMENT_KEY,
            "left",
        )
        .fillna("inserted", "origin")
    )
    salting = Salting.for_records(history.read())

    def upsert_records(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return salting.join(
            existing_df, changes_df.select(*PLACEMENT_KEY), PLACEMENT_KEY, "anti"
        ).unionByName(changes_df)

    history.merge(corrections_df, upsert_records)
    return salting.join(history.read(), origins_df, PLACEMENT_KEY).fillna(
        "stored", "origin"
    )
