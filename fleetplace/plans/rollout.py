"""Migration steps and region outage impact for placement plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import is_true, all_not_null, total
from fleetplace.operators.placements import current_deployments
from fleetplace.schemas import DEPLOYMENT_KEY


def deduplicate_plans(plans: DataFrame) -> DataFrame:
    """Return the distinct combinations of strategy, service and region."""
    return plans.select("strategy", *DEPLOYMENT_KEY).distinct()


def planned_hosts(plans: DataFrame) -> DataFrame:
    """Return one row per plan and service, with its distinct regions in ``hosts``."""
    return plans.groupBy("strategy", "service_id").agg(
        F.collect_set("region").alias("hosts")
    )


def migration_steps(plans: DataFrame, placement: DataFrame) -> DataFrame:
    """List the deployments to add, keep and remove to migrate each planned service from its current regions."""
    deployments_by_service = (
        current_deployments(placement)
        .groupBy("service_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("region", "instances"))).alias(
                "running"
            )
        )
    )
    combined_regions = F.coalesce(
        F.array_union("hosts", F.map_keys("running")), "hosts"
    )
    is_planned = F.array_contains("hosts", F.col("region"))
    is_running = is_true(F.map_contains_key("running", F.col("region")))
    return (
        planned_hosts(plans)
        .join(deployments_by_service, "service_id", "left")
        .withColumn("region", F.explode(combined_regions))
        .select(
            "strategy",
            *DEPLOYMENT_KEY,
            F.when(~is_planned, "remove")
            .when(is_running, "keep")
            .otherwise("add")
            .alias("action"),
            F.try_element_at("running", F.col("region")).alias("current_instances"),
        )
    )


def region_outage_impact(
    plans: DataFrame, services: DataFrame, traffic: DataFrame
) -> DataFrame:
    """For each plan and region, count the services hosted only there and sum their requests from all regions."""
    requests = (
        traffic.filter(all_not_null("service_id"))
        .groupBy("service_id")
        .agg(F.sum("requests").alias("requests"))
    )
    is_single_region = F.size("hosts") == 1
    return (
        planned_hosts(plans)
        .join(services.select("service_id", "latency_critical"), "service_id", "left")
        .join(requests, "service_id", "left")
        .withColumn("region", F.explode("hosts"))
        .groupBy("strategy", "region")
        .agg(
            F.count("*").alias("hosted_services"),
            F.count_if(is_single_region).alias("stranded_services"),
            F.count_if(is_single_region & F.col("latency_critical")).alias(
                "stranded_critical"
            ),
            total("requests", where=is_single_region).alias("stranded_requests"),
        )
    )
