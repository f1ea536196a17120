"""Blocs of pairs that move alike, by k-means on their return profiles.

Several fits share every pass over the profiles, and the best one counts. Starting centres are
drawn from all profiles by hashes of their pairs, so the same input gives the same blocs on any
cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.models.profiles import ReturnProfiles, to_dense_matrix
from fxlake.schemas import PAIR_KEY
from fxlake.workspace import create_local_df

_SCHEMA = "base string, currency string, cluster int, distance double"
_NUM_FITS = 4
# The fit has settled when at most this share of the pairs would still change their bloc.
_CONVERGENCE_TOLERANCE = 0.01
# Profiles whose squared distance is below this are the same profile.
_DISTANCE_EPSILON = 1e-13


def cluster_pairs(stored: DataFrame, clusters: int = 8) -> DataFrame:
    """Each profiled pair's ``cluster``, and its ``distance`` from that cluster's mean profile."""
    profiles = ReturnProfiles.of(stored)
    days = profiles.days
    if not len(days):
        return create_local_df(stored.sparkSession, [], _SCHEMA)

    fits = np.zeros((_NUM_FITS, 0, len(days)))
    while (
        fits.shape[1] < clusters
        and len(drawn := _sample_centroids(profiles, fits)) == _NUM_FITS
    ):
        fits = np.concatenate([fits, drawn[:, None]], axis=1)
    centres, means = _run_lloyd_iterations(profiles, fits)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_dense_matrix(batch, days)
            cluster = _nearest_centroids(block, centres).astype(np.int32)
            distance = np.linalg.norm(block - means[cluster], axis=1)
            pair = {name: batch[name] for name in PAIR_KEY}
            yield pa.record_batch({**pair, "cluster": cluster, "distance": distance})

    return profiles.rows.mapInArrow(assign, _SCHEMA)


def _squared_distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return 1 - 2 * block @ centres.T + (centres**2).sum(axis=1)


def _nearest_centroids(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(block, centres).argmin(axis=1)


def _sample_centroids(profiles: ReturnProfiles, fits: np.ndarray) -> np.ndarray:
    """A new centre for each fit, as in k-means++. A fit that has every profile already gets none.

    Each profile draws an exponential wait, divided by its squared distance from the fit's
    centres. The shortest wait then falls to a profile in proportion to that distance.
    """
    days = profiles.days

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_dense_matrix(batch, days)
            waits = batch["waits"].flatten().to_numpy().reshape(-1, len(fits))
            for fit, centres in enumerate(fits):
                gaps = _squared_distances(block, centres).min(axis=1, initial=4)
                if len(new := np.flatnonzero(gaps > _DISTANCE_EPSILON)):
                    own = waits[new, fit] / gaps[new]
                    centre = block[new[own.argmin()]]
                    yield pa.record_batch(
                        {"fit": [fit], "wait": [own.min()], "centre": [centre]}
                    )

    hashes = (
        F.xxhash64(*PAIR_KEY, F.lit(fit), F.lit(fits.shape[1]))
        for fit in range(len(fits))
    )
    waits = F.array(*(-F.log((F.pmod(value, 2**52) + 0.5) / 2**52) for value in hashes))
    schema = "fit bigint, wait double, centre array<double>"
    offers = profiles.rows.withColumn("waits", waits).mapInArrow(offer, schema)
    winners = (
        offers.groupBy("fit").agg(F.min(F.struct("wait", "centre")).centre).collect()
    )
    return np.array([centre for _, centre in sorted(winners)])


def _compute_cluster_stats(
    block: np.ndarray, fits: np.ndarray, earlier: np.ndarray | None
) -> np.ndarray:
    """Per fit and cluster: its members, newcomers, squared distances and sum of profiles."""
    tallies = []
    for fit, centres in enumerate(fits):
        gaps = _squared_distances(block, centres)
        cluster = gaps.argmin(axis=1)
        moved = cluster != (
            -1 if earlier is None else _nearest_centroids(block, earlier[fit])
        )
        summands = np.column_stack(
            [np.ones(len(block)), moved, gaps.min(axis=1), block]
        )
        tallies.append(np.eye(len(centres))[cluster].T @ summands)
    return np.array(tallies)


def _run_lloyd_iterations(
    profiles: ReturnProfiles, fits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's iteration, until the best fit has settled: its centres, and their members' means."""
    earlier, least_error = None, np.inf
    while True:
        tallies = profiles.total(
            partial(_compute_cluster_stats, fits=fits, earlier=earlier)
        )
        sizes, moved, errors, sums = np.split(
            tallies.reshape(*fits.shape[:2], -1), [1, 2, 3], 2
        )
        best = errors.sum(axis=1).argmin()
        if moved[best].sum() <= _CONVERGENCE_TOLERANCE * sizes[best].sum():
            return earlier[best], fits[best]
        if earlier is not None and errors[best].sum() >= least_error:
            raise ArithmeticError("k-means has stopped making progress")
        earlier = fits
        fits = sums / np.maximum(sizes, 1)
        least_error = errors[best].sum()
        for cluster in np.flatnonzero((sizes == 0).any(axis=0)):
            empty = sizes[:, cluster, 0] == 0
            drawn = _sample_centroids(profiles, np.delete(fits, cluster, axis=1))
            earlier, fits[empty, cluster] = None, drawn[empty]
