"""Compare placement strategies with each other and with the current placement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.plans.routing import Routes, rerouted_plan_metrics
from fleetplace.runtime import materialize, union_all
from fleetplace.schemas import DEPLOYMENT_KEY

TODAY = "today"


def compare_plans(
    plans: Mapping[str, DataFrame],
    current: DataFrame,
    services: DataFrame,
    routes: Routes,
    regions: DataFrame,
) -> DataFrame:
    """Return the rerouted metrics and ``deployments`` count for each named plan and the ``current`` placement.

    All are evaluated on the same traffic: that of catalog services that are currently deployed and have demand. A
    service with no region in a plan keeps its current placement.
    """
    baseline = current.join(services, "service_id", "semi").join(
        routes.demand, "service_id", "semi"
    )
    baseline = materialize(baseline.select(*DEPLOYMENT_KEY))
    planned = union_all(
        plan.select(*DEPLOYMENT_KEY, F.lit(name).alias("strategy"))
        for name, plan in plans.items()
    )
    planned = materialize(planned.dropna().join(baseline, "service_id", "semi"))
    fallback = baseline.withColumn("strategy", F.explode(F.lit([TODAY, *plans])))
    deployments = materialize(
        planned.unionByName(fallback.join(planned, ["strategy", "service_id"], "anti"))
    )
    counts = deployments.groupBy("strategy").agg(F.count("*").alias("deployments"))
    return (
        rerouted_plan_metrics(deployments, routes, regions)
        .join(counts, "strategy")
        .orderBy("avg_latency_ms")
    )
