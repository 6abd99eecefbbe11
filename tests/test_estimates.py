"""Tests that compare approximate and iterative queries with exact computations."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import lit

from magnetide.models.regimes import REGIME_MEASUREMENTS, cluster_wind_regimes
from magnetide.plans.quality import PROFILE_QUANTILES
from magnetide.plans.storms import compute_markov_outlook
from magnetide.queries import events, series, storms
from magnetide.sources import schemas
from tests.support import at, run_reference_query, make_df, collect_sorted_rows


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference_pdf = (
        run_reference_query("archive_values", data_dir)
        .to_pandas()
        .query("measure != 'kp'")
    )
    groups = {
        key: group.to_numpy()
        for key, group in reference_pdf.groupby(
            [reference_pdf.datetime.dt.year, "measure"]
        ).x
    }
    result = collect_sorted_rows(series.measurement_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, quantile) for key in groups for quantile in PROFILE_QUANTILES
    ]
    for year, measure, quantile, count, value in result:
        values = groups[year, measure]
        assert count == len(values) and value in values
        assert (values < value).sum() <= (quantile + 0.001) * count + 1
        assert (values <= value).sum() >= (quantile - 0.001) * count - 1


def test_region_estimates_are_within_tolerance_and_flare_counts_are_exact(
    spark, awkward_dir
):
    flares_pdf = (
        run_reference_query("archive_flares_by_year", awkward_dir)
        .to_pandas()
        .drop_duplicates("event_id")
    )
    periods = {str(year): pdf for year, pdf in flares_pdf.groupby("year")} | {
        "all": flares_pdf
    }
    region_counts = {
        name: len(pdf.value_counts(["series_id", "active_region"]))
        for name, pdf in periods.items()
    }
    expected = [
        (name, len(pdf), pytest.approx(region_counts[name], rel=0.05, abs=2))
        for name, pdf in periods.items()
    ]
    assert (
        collect_sorted_rows(events.approx_active_regions(spark, awkward_dir))
        == expected
    )


def test_markov_outlook_matches_transition_matrix_powers(spark, sample_dir):
    clean_pdf = (
        run_reference_query("clean_series", sample_dir).to_pandas().dropna(subset="kp")
    )
    states = clean_pdf[["series_id", "datetime"]].assign(state=clean_pdf.kp.astype(int))
    pairs = states.merge(
        states.assign(datetime=states.datetime - pd.Timedelta(hours=3)),
        on=["series_id", "datetime"],
    )
    transitions = pd.crosstab(pairs.state_x, pairs.state_y, normalize="index")
    probs = transitions.to_numpy()
    is_storm = transitions.index.to_numpy() >= 4
    result = collect_sorted_rows(storms.kp_markov_outlook(spark, sample_dir))
    assert [row[:2] for row in result] == [
        (state, lead) for state in transitions.index for lead in range(3, 73, 3)
    ]
    for state, lead, storm_prob, cumulative_prob in result:
        row = transitions.index.get_loc(state)
        assert storm_prob == pytest.approx(
            np.linalg.matrix_power(probs, lead // 3)[row, is_storm].sum()
        )
        assert cumulative_prob == pytest.approx(
            1 - np.linalg.matrix_power(probs * ~is_storm, lead // 3)[row].sum()
        )


def test_state_without_outgoing_transitions_is_absorbing(spark):
    hourly_df = make_df(
        spark,
        f"{schemas.SERIES_HOUR}, kp double",
        [(1, at(0), 1.7), (1, at(3), 5.0), (2, at(3), 2.0)],
    )
    assert collect_sorted_rows(
        compute_markov_outlook(hourly_df).where("lead_hours = 72")
    ) == [(1, 72, 1, 1), (2, 72, 0, 0), (5, 72, 1, 1)]
    assert compute_markov_outlook(hourly_df.where("kp > 9")).isEmpty()


@pytest.mark.parametrize(
    "speeds",
    [[], [400] * 3, [300] * 50 + [800], [300] * 200 + [300.001, 300.002, 9000]],
)
def test_regime_count_matches_distinct_points_up_to_four(spark, speeds):
    schema = ", ".join(
        [schemas.SERIES_HOUR, *(f"{name} double" for name in REGIME_MEASUREMENTS)]
    )
    hourly_df = make_df(
        spark,
        schema,
        [
            (1, at(hour), speed, 5, 1e5, 4)
            for hour, speed in enumerate([*speeds, 0, None])
        ],
    )
    assert [row[2] for row in collect_sorted_rows(cluster_wind_regimes(hourly_df))] == [
        sorted(set(speeds)).index(speed) for speed in speeds
    ]


def test_clustering_raises_on_too_few_regimes(spark, monkeypatch):
    single_cluster_model = SimpleNamespace(
        transform=lambda df: df.withColumn("prediction", lit(0))
    )
    monkeypatch.setattr(KMeans, "fit", lambda *_: single_cluster_model)
    schema = ", ".join(
        [schemas.SERIES_HOUR, *(f"{name} double" for name in REGIME_MEASUREMENTS)]
    )
    with pytest.raises(RuntimeError, match="only 1 of 4 regimes"):
        cluster_wind_regimes(
            make_df(
                spark,
                schema,
                [(1, at(hour), 300 + hour, 5, 1e5, 4) for hour in range(6)],
            )
        )
