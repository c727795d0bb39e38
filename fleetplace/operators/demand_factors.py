"""Fit the demand model, expected requests = service factor * region factor * period factor, to recorded traffic.

Simple per-region means are biased because large services are concentrated in some regions. Instead, the factors
are chosen so that fitted totals match observed totals for every service, region and period, which is a Poisson
regression with one fixed effect per service. Each service factor has a closed form given the other factors, so
it stays local to the task that processes the service. Only the few region and period factors are optimized,
using Newton's method with one pass over a per-service table per iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DEFAULT_PROFILE, DemandProfile, is_weekend
from fleetplace.functions.literals import name_array
from fleetplace.functions.numeric import all_not_null
from fleetplace.operators.regions import region_names
from fleetplace.runtime import materialize, create_small_df

PERIODS = [
    f"{day_type}_{daypart}"
    for day_type in ("weekday", "weekend")
    for daypart in ("peak", "night", "shoulder")
]
FACTORS_SCHEMA = "kind string, name string, samples bigint, factor double"

_MAX_PASSES = 200
# Cap the step size in log space, because Newton's method overshoots far from the solution.
_MAX_LOG_STEP = 2.0
# Eigenvalues at or below this threshold mark unidentifiable directions, such as the common scale of all regions.
_FLAT_CURVATURE = 1e-12


def fit_demand_factors(
    traffic: DataFrame,
    regions: DataFrame,
    profile: DemandProfile = DEFAULT_PROFILE,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return ``samples`` and ``factor`` per region and period with traffic, with each kind's max factor scaled to 1."""
    region_labels = region_names(regions)
    service_cells = materialize(
        _aggregate_service_cells(traffic, region_labels, profile)
    )
    samples, requests = _cell_totals(service_cells, len(region_labels))
    factors = np.exp(_maximize_likelihood(service_cells, samples, requests, tolerance))
    factor_groups = [
        ("region", region_labels, samples.sum(axis=1), factors[: len(region_labels)]),
        ("period", PERIODS, samples.sum(axis=0), factors[len(region_labels) :]),
    ]
    rows = [
        (kind, label, int(count), float(factor / group_factors[counts > 0].max()))
        for kind, labels, counts, group_factors in factor_groups
        for label, count, factor in zip(labels, counts, group_factors, strict=True)
        if count > 0
    ]
    return create_small_df(traffic.sparkSession, rows, FACTORS_SCHEMA)


def _aggregate_service_cells(
    traffic: DataFrame, region_labels: list[str], profile: DemandProfile
) -> DataFrame:
    """Aggregate row counts and requests per service and cell, a flat index into the region-by-period grid."""
    region_index = F.array_position(name_array(region_labels), F.col("region")) - 1
    period_name = F.concat(
        F.when(F.col("is_weekend"), "weekend_").otherwise("weekday_"), "daypart"
    )
    period_index = F.array_position(name_array(PERIODS), period_name) - 1
    cell = F.struct(
        (region_index * len(PERIODS) + period_index).alias("cell"),
        "samples",
        "requests",
    )
    return (
        traffic.filter(
            all_not_null("service_id", "timestamp")
            & (F.col("requests") > 0)
            & F.col("region").isin(region_labels)
        )
        .groupBy(
            "service_id",
            "region",
            is_weekend().alias("is_weekend"),
            profile.daypart().alias("daypart"),
        )
        .agg(
            F.count("*").alias("samples"),
            F.sum(F.col("requests").cast("double")).alias("requests"),
        )
        .groupBy("service_id")
        .agg(F.collect_list(cell).alias("cells"), F.sum("requests").alias("requests"))
    )


def _cell_totals(
    service_cells: DataFrame, num_regions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect fleet-wide row counts and request totals as region-by-period arrays."""
    samples = np.zeros((num_regions, len(PERIODS)), dtype=np.int64)
    requests = np.zeros(samples.shape)
    totals = (
        service_cells.select(F.inline("cells"))
        .groupBy("cell")
        .sum("samples", "requests")
    )
    for cell, cell_samples, cell_requests in totals.collect():
        samples.flat[cell], requests.flat[cell] = cell_samples, cell_requests
    return samples, requests


@dataclass(frozen=True)
class _FitStats:
    """Statistics summed over all services for one candidate set of factors."""

    fitted: np.ndarray
    share_products: np.ndarray
    log_normalizer: float


def _maximize_likelihood(
    service_cells: DataFrame,
    samples: np.ndarray,
    requests: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the maximum-likelihood log factors, regions first and then periods."""
    observed = _margins(requests)
    log_factors = np.log(np.maximum(observed, 1) / np.maximum(_margins(samples), 1))
    step = np.zeros_like(log_factors)
    best_log_likelihood = -np.inf
    rounding_tolerance = 1e-12 * requests.sum()
    for _ in range(_MAX_PASSES):
        stats = _compute_fit_stats(service_cells, log_factors + step, len(samples))
        log_likelihood = observed @ (log_factors + step) - stats.log_normalizer
        if log_likelihood < best_log_likelihood - rounding_tolerance:
            step /= 2
            continue
        log_factors = log_factors + step
        best_log_likelihood = log_likelihood
        step = _newton_step(stats, observed)
        if np.abs(step).max() < tolerance:
            return log_factors + step
    raise RuntimeError(
        f"The demand factors did not settle within {_MAX_PASSES} passes."
    )


def _newton_step(stats: _FitStats, observed: np.ndarray) -> np.ndarray:
    grid = stats.fitted
    expected = _margins(stats.fitted)
    gram_matrix = np.block(
        [[np.diag(grid.sum(axis=1)), grid], [grid.T, np.diag(grid.sum(axis=0))]]
    )
    # Scale to a unit diagonal so that a low-traffic region's curvature is not mistaken for rounding error.
    scale = np.divide(
        1, np.sqrt(expected), out=np.zeros_like(expected), where=expected > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (gram_matrix - stats.share_products) * np.outer(scale, scale)
    )
    is_identifiable = eigenvalues > _FLAT_CURVATURE
    projected_gradient = eigenvectors[:, is_identifiable].T @ (
        scale * (observed - expected)
    )
    step = scale * (
        eigenvectors[:, is_identifiable]
        @ (projected_gradient / eigenvalues[is_identifiable])
    )
    return step / max(1.0, np.abs(step).max() / _MAX_LOG_STEP)


def _compute_fit_stats(
    service_cells: DataFrame, log_factors: np.ndarray, num_regions: int
) -> _FitStats:
    """Compute fit statistics in one pass. Each partition emits one vector of partial sums, regardless of its size."""
    grid = np.exp(np.add.outer(log_factors[:num_regions], log_factors[num_regions:]))
    vector_size = grid.size + log_factors.size**2 + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vector_size)
        for batch in batches:
            cells = batch["cells"].flatten()
            requests = batch["requests"].to_numpy()
            row_indices = batch["cells"].value_parent_indices().to_numpy()
            samples = np.zeros((batch.num_rows, grid.size))
            samples[row_indices, cells.field("cell").to_numpy()] = cells.field(
                "samples"
            ).to_numpy()
            weights = samples.reshape(-1, *grid.shape) * grid
            normalizers = weights.sum(axis=(1, 2))
            shares = (
                np.hstack([weights.sum(axis=2), weights.sum(axis=1)])
                / normalizers[:, None]
            )
            fitted = np.tensordot(requests / normalizers, weights, axes=1)
            share_products = (shares.T * requests) @ shares
            sums += np.concatenate(
                [
                    fitted.ravel(),
                    share_products.ravel(),
                    [requests @ np.log(normalizers)],
                ]
            )
        yield pa.record_batch({"position": np.arange(vector_size), "amount": sums})

    partial_sums = service_cells.select("cells", "requests").mapInArrow(
        aggregate_partition, "position bigint, amount double"
    )
    totals = (
        partial_sums.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros(vector_size)
    sums[totals["position"].to_numpy()] = totals["amount"].to_numpy()
    return _FitStats(
        sums[: grid.size].reshape(grid.shape),
        sums[grid.size : -1].reshape(log_factors.size, -1),
        sums[-1],
    )


def _margins(grid: np.ndarray) -> np.ndarray:
    """Return the marginal totals, regions first and then periods."""
    return np.concatenate([grid.sum(axis=1), grid.sum(axis=0)])
