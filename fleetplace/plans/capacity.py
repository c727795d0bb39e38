"""Assign one home region to each service, subject to a limit on the number of services per region."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal
from fleetplace.operators.ordering import SORT_KEY, nth_sort_key, with_sort_key
from fleetplace.operators.regions import region_names
from fleetplace.plans.routing import Routes
from fleetplace.runtime import evaluate_once, materialize

_NEVER_FULL_SENTINEL = 2**63 - 1


def capacity_assignment(
    routes: Routes, regions: DataFrame, headroom: float = 1.25
) -> DataFrame:
    """Assign each service with demand to one region, capping each region at ``headroom`` times an even share.

    The result matches a greedy scan of all service-host pairs in ascending order of user latency, accepting a
    pair if the service is unassigned and the host has capacity. That scan is sequential, but it is fully
    determined by each host's cutoff, the sort key at which it fills up. The cutoffs are found by deferred
    acceptance: each service picks its best host within the current cutoffs, hosts over capacity lower their
    cutoffs, and this repeats. Each iteration finalizes at least one host, so there is at most one iteration per
    host, plus one to confirm convergence.
    """
    if headroom < 1:
        raise ValueError(
            "With a headroom below 1 the regions cannot hold all services."
        )
    names = region_names(regions)
    pairs = with_sort_key(
        routes.user_latencies(regions.select("region")),
        "user_latency_ms",
        "service_id",
        "region",
    )
    options = F.sort_array(
        F.collect_list(F.struct(SORT_KEY, "region", "user_latency_ms"))
    )
    services = materialize(pairs.groupBy("service_id").agg(options.alias("options")))
    capacity = math.ceil(headroom * services.count() / max(len(names), 1))

    cutoffs = dict.fromkeys(names, _NEVER_FULL_SENTINEL)
    while True:
        assignments = _select_best_available_hosts(services, cutoffs)
        overloaded = (
            nth_sort_key(assignments, "region", F.lit(capacity))
            .filter(F.col("group_size") > capacity)
            .collect()
        )
        if not overloaded:
            return assignments.drop(SORT_KEY)
        cutoffs |= {host.region: host[SORT_KEY] for host in overloaded}


def _select_best_available_hosts(
    services: DataFrame, cutoffs: dict[str, int]
) -> DataFrame:
    cutoff_map = typed_literal(cutoffs, "map<string, bigint>")
    available_options = F.filter(
        "options", lambda option: option[SORT_KEY] <= cutoff_map[option.region]
    )
    return evaluate_once(services, home=F.get(available_options, 0)).select(
        "service_id", "home.*"
    )
