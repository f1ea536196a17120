from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake import schemas
from fxlake.models.anomalies import score_quotes
from fxlake.models.blocs import cluster_pairs
from fxlake.models.factors import compute_return_factors
from fxlake.models.forecast import backtest
from fxlake.queries import returns, sql
from fxlake.sources.datasets import read_table
from tests.support import (
    assert_rows,
    at,
    get_dataset_path,
    march,
    run_duckdb_query,
    table,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_data):
    return (
        awkward_data if request.param == "awkward" else get_dataset_path(request.param)
    )


def build_profile_matrix(data_dir):
    returns_pdf = run_duckdb_query(
        f"WITH {sql.RETURNS_CTE} FROM returns", data_dir
    ).to_pandas()
    matrix = returns_pdf.pivot(
        index=["base", "currency"], columns="date", values="log_return"
    )
    matrix = matrix[(matrix.count(axis=1) >= 20) & (matrix.abs().max(axis=1) > 0)]
    matrix = matrix.dropna(axis=1, how="all").fillna(0)
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def make_two_profile_df():
    periods = {"a": 2, "b": 2, "c": 3, "pegged": 1}
    rows = [
        (march(d), "X", code, 1.0 + d % periods[code])
        for code in periods
        for d in range(25)
    ]
    return table(schemas.WAREHOUSE_SCHEMA, rows)


def test_factors_match_dense_svd(spark, data_dir):
    matrix = build_profile_matrix(data_dir)
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    factors_pdf = (
        returns.return_factors(spark, data_dir)
        .toPandas()
        .sort_values(["factor", "date"])
    )
    assert factors_pdf.factor.unique().tolist() == [1, 2, 3]
    for (_, factor), singular_value, vector in zip(
        factors_pdf.groupby("factor"), singular_values, right_vectors
    ):
        assert factor.date.tolist() == matrix.columns.tolist()
        expected_weights = vector * np.sign(vector[np.abs(vector).argmax()])
        assert factor.weight.tolist() == pytest.approx(expected_weights, abs=1e-9)
        assert factor.share.to_numpy() == pytest.approx(singular_value**2 / len(matrix))


def test_clustering_converges(spark, data_dir):
    matrix = build_profile_matrix(data_dir)
    clusters_pdf = (
        returns.cluster_pairs(spark, data_dir)
        .toPandas()
        .set_index(["base", "currency"])
    )
    assert len(clusters_pdf) == len(matrix)
    clusters_pdf = clusters_pdf.loc[matrix.index]
    assert sorted(clusters_pdf.cluster.unique()) == list(range(8))
    centroids = matrix.groupby(clusters_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(matrix.to_numpy()[:, None] - centroids, axis=2)
    assert clusters_pdf.distance.tolist() == pytest.approx(
        distances[range(len(clusters_pdf)), clusters_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.98
    assert (clusters_pdf.distance**2).sum() < 0.95 * (
        (matrix - matrix.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_are_independent_of_partitioning(spark):
    rates_df = read_table(spark, get_dataset_path("sf0.01"), "stored_rates")
    expected = cluster_pairs(rates_df).drop("distance").collect()
    assert_rows(cluster_pairs(rates_df.repartition(5)).drop("distance"), expected)


def test_few_distinct_profiles_give_fewer_clusters_and_factors(spark):
    cluster_by_currency = dict(
        cluster_pairs(make_two_profile_df()).select("currency", "cluster").collect()
    )
    assert cluster_by_currency.keys() == {"a", "b", "c"}
    assert (
        cluster_by_currency["a"] == cluster_by_currency["b"] != cluster_by_currency["c"]
    )
    assert_rows(
        compute_return_factors(make_two_profile_df()).select("factor").distinct(),
        [(1,), (2,)],
    )


def test_forecast_beats_naive_baseline_on_holdout_set(spark):
    forecast_pdf = returns.forecast_rates(spark, get_dataset_path("sf0.1")).toPandas()

    def compute_clipped_log_mae(predictions):
        return np.log(predictions / forecast_pdf.rate).abs().clip(upper=0.1).mean()

    assert compute_clipped_log_mae(
        forecast_pdf.predicted_rate
    ) < 0.98 * compute_clipped_log_mae(forecast_pdf.previous_rate)


def test_forecast_has_no_lookahead_bias(spark, awkward_data):
    rates_df = read_table(spark, awkward_data, "stored_rates")
    perturbed_rate = F.when(F.col("date") >= march(6), F.col("rate") * 3).otherwise(
        F.col("rate")
    )
    original_df, perturbed_df = (
        backtest(df, march(1))
        for df in (rates_df, rates_df.withColumn("rate", perturbed_rate))
    )
    within_cutoff = F.col("date") <= march(6)
    assert_rows(
        perturbed_df.where(within_cutoff).drop("rate"),
        original_df.where(within_cutoff).drop("rate").collect(),
    )
    query = f"""WITH {sql.RETURNS_CTE} SELECT date, base, currency, rate, previous_rate FROM returns
              WHERE date >= '2024-03-01' AND previous_rate IS NOT NULL"""
    expected = [
        tuple(row.values()) for row in run_duckdb_query(query, awkward_data).to_pylist()
    ]
    in_range_df = original_df.where("predicted_rate BETWEEN 1e-9 AND 1e9")
    assert_rows(in_range_df.drop("predicted_rate"), expected)


def test_flags_only_injected_anomalies(spark):
    rng, rows = Random(5), []
    feed_params = {
        "a": (1, 0.001),
        "b": (1, 0.001),
        "c": (1, 0.001),
        "high": (1.03, 0.001),
    }
    feed_params["noisy"] = (1, 0.006)
    for day in (11, 12, 13):
        for source, (bias, noise) in feed_params.items():
            for hour in range(20):
                rate = day * bias * rng.gauss(1, noise)
                quoted_at = at(day, hour)
                rows.append(
                    (march(day), source, quoted_at, str(quoted_at), "X", "Y", str(rate))
                )
        sparse_pair_rate = "50" if day == 12 else "5"
        rows.append(
            (march(day), "a", at(day), str(at(day)), "X", "thin", sparse_pair_rate)
        )
    anomalies = [("a", "120"), ("high", "1.236"), ("b", "12.36")]
    rows += [
        (march(12), s, at(12), str(at(12, 3, 30)), "X", "Y", rate)
        for s, rate in anomalies
    ]
    rows.append((march(12), "a", at(12), "pending", "X", "Y", "12"))
    history_df = table(schemas.WAREHOUSE_SCHEMA, [(march(8), "X", "thin", 5.0)])

    scored_pdf = score_quotes(
        table(schemas.RAW_QUOTE_SCHEMA, rows), history_df
    ).toPandas()
    assert len(scored_pdf) == len(rows) - 1
    assert sorted(scored_pdf.rate[scored_pdf.suspicious]) == [1.236, 12.36, 50, 120]
    assert scored_pdf.feed_bias[
        scored_pdf.source == "high"
    ].to_numpy() == pytest.approx(0.03, abs=0.002)


def test_every_valid_quote_gets_a_finite_score(spark, awkward_data):
    scored_pdf = returns.score_quote_anomalies(spark, awkward_data).toPandas()
    assert (
        len(scored_pdf)
        == run_duckdb_query(
            f"WITH {sql.VALID_QUOTES_CTE} FROM valid", awkward_data
        ).num_rows
    )
    assert np.isfinite(scored_pdf[["expected_rate", "score"]].to_numpy()).all()
