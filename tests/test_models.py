"""Tests for the fitted models: holdout accuracy, absence of data leakage, and recovery of injected effects."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.plans.engagement.traffic_index import (
    run_like_for_like_traffic_index,
    traffic_index,
)
from inkledger.plans.lifecycle.uplift import estimate_approval_uplift
from inkledger.plans.models import (
    audit_outcome,
    churn,
    earnings_forecast,
    learning,
    penalty_risk,
)
from inkledger.plans.models.device_rates import (
    fit_device_rates,
    run_device_rate_regression,
)
from inkledger.plans.models.learning import (
    MEDIAN_TOLERANCE,
    fit_median_regression,
    fit_logistic_regression,
)
from inkledger.plans.models.traffic_profiles import (
    PROFILE_SHARE_COLUMNS,
    segment_publishers,
    run_publisher_segments,
)
from inkledger.plans.risk.fake_traffic import (
    compute_fraud_scores,
    run_traffic_fraud_scores,
)
from inkledger.sources.inputs import read_inputs
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    query_duckdb_rows,
    make_df,
    records,
    collect_rows,
    table,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_beats_baselines(
    labels: pd.Series, probabilities: pd.Series, baseline_scores: pd.Series
) -> None:
    labels = labels.astype(float)
    assert probabilities.between(0, 1).all()
    assert compute_roc_auc(labels, probabilities) > compute_roc_auc(
        labels, baseline_scores
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def test_churn_model_beats_active_days_baseline(spark, data_dir):
    scores = churn.run_publisher_churn_model(spark, data_dir).toPandas()
    reference_sql = """
        SELECT user_id, count(DISTINCT dt) FILTER (dt <= '20181007') AS days, max(dt) <= '20181007'
        FROM activity WHERE user_id IS NOT NULL AND user_active_state = 'yes' AND dt BETWEEN '20180924' AND '20181021'
        GROUP BY user_id HAVING days > 0"""
    assert_rows_equal(
        scores.iloc[:, :3].itertuples(index=False),
        query_duckdb_rows(data_dir, reference_sql),
    )
    assert_beats_baselines(
        scores.churned, scores.churn_probability, -scores.active_days
    )


def test_penalty_model_beats_past_penalties_baseline(spark, data_dir):
    scores = penalty_risk.run_penalty_risk_model(spark, data_dir).toPandas()
    reference_sql = """
        SELECT user_id, count(DISTINCT dt) FILTER (dt <= '20181007'),
               count(*) FILTER (dt BETWEEN '20181008' AND '20181021') > 0
        FROM (SELECT DISTINCT user_id FROM earnings WHERE dt BETWEEN '20180924' AND '20181007')
        LEFT JOIN penalties USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_rows_equal(
        scores.iloc[:, :3].itertuples(index=False),
        query_duckdb_rows(data_dir, reference_sql),
    )
    assert_beats_baselines(
        scores.penalised, scores.penalty_probability, scores.past_penalty_days
    )


def test_audit_model_beats_publisher_level_baseline(spark, data_dir):
    scores = audit_outcome.run_audit_outcome_model(spark, data_dir).toPandas()
    reference_sql = """
        SELECT s.user_id, s.dt AS apply_dt,
               first(audit_status = '3' ORDER BY a.dt, audit_status)
                   FILTER (a.dt > s.dt AND audit_status IN ('3', '4')) AS decision,
               min(level) FILTER (a.dt = s.dt) AS level
        FROM user_stat s LEFT JOIN activity a USING (user_id)
        WHERE s.user_id IS NOT NULL AND if_apply = 1 AND s.dt >= '20180924' GROUP BY ALL"""
    assert_rows_equal(
        scores.iloc[:, :3].itertuples(index=False),
        [row[:3] for row in query_duckdb_rows(data_dir, reference_sql)],
    )
    labelled = scores.merge(query_duckdb(data_dir, reference_sql).to_pandas()).dropna(
        subset="approved"
    )
    assert_beats_baselines(
        labelled.approved, labelled.approval_probability, -labelled.level.fillna(99)
    )


def test_forecast_beats_naive_last_week_baseline(spark, data_dir):
    forecast = earnings_forecast.run_weekly_earnings_forecast(
        spark, data_dir
    ).toPandas()
    reference_sql = """
        SELECT user_id, coalesce(sum(amount) FILTER (dt BETWEEN '20181008' AND '20181014'), 0),
               coalesce(sum(amount) FILTER (dt BETWEEN '20181015' AND '20181021'), 0)
        FROM earnings WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING bool_or(dt BETWEEN '20180917' AND '20181014')"""
    assert_rows_equal(
        forecast.iloc[:, :3].itertuples(index=False),
        query_duckdb_rows(data_dir, reference_sql),
    )
    assert forecast.forecast_amount.between(0, 1e12).all()
    log_amounts = np.log1p(forecast.iloc[:, 1:].astype(float).clip(lower=0))
    mae = log_amounts.sub(log_amounts.actual_amount, axis=0).abs().mean()
    assert mae.forecast_amount < 0.95 * mae.last_week_amount


@pytest.mark.parametrize(
    ("model", "inputs", "as_of"),
    [
        (churn.churn_backtest, ["activity"], "20181007"),
        (penalty_risk.penalty_backtest, ["earnings", "penalties"], "20181007"),
        (earnings_forecast.forecast_backtest, ["earnings"], "20181014"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_data, model, inputs, as_of
):
    input_dfs = read_inputs(spark, str(sample_data / "sf0.01"), *inputs)
    full_df = model(*input_dfs, as_of)
    as_of_df = model(*(df.where(F.col("dt") <= as_of) for df in input_dfs), as_of)
    assert_rows_equal(
        full_df.select("user_id", full_df.columns[-1]),
        collect_rows(as_of_df, "user_id", as_of_df.columns[-1]),
    )


def test_post_application_data_does_not_leak_into_approval_scores(spark, sample_data):
    input_dfs = read_inputs(spark, str(sample_data / "sf0.01"), "user_stat", "activity")
    full_df = audit_outcome.predict_approval_scores(*input_dfs, "20180924").where(
        "apply_dt <= '20181001'"
    )
    as_of_df = audit_outcome.predict_approval_scores(
        *(df.where("dt <= '20181001'") for df in input_dfs), "20180924"
    )
    assert as_of_df.count() > 0
    assert_rows_equal(full_df.drop("approved"), collect_rows(as_of_df.drop("approved")))


def test_logistic_regression_returns_smoothed_rate_for_single_class(spark):
    training_df = make_df(spark, "x double, hit boolean", [(1.0, False), (2.0, False)])
    assert collect_rows(
        training_df.select(fit_logistic_regression(training_df, ["x"], "hit"))
    ) == [(0.25,), (0.25,)]


def test_device_rates_match_least_squares_solution(spark, data_dir):
    earnings_sql = "SELECT fc_level, pc_pv, wap_pv, app_pv, amount::DOUBLE AS amount FROM earnings WHERE amount > 0"
    rows = query_duckdb(data_dir, earnings_sql).to_pandas().dropna()
    expected = []
    for tier in "abcd":
        tier_rows = rows[rows.fc_level == tier]
        rates, (rss,), *_ = np.linalg.lstsq(
            tier_rows[["pc_pv", "wap_pv", "app_pv"]] / 1000, tier_rows.amount
        )
        expected.append(
            (tier, len(tier_rows), *rates, 1 - rss / (tier_rows.amount**2).sum())
        )
    assert_rows_equal(run_device_rate_regression(spark, data_dir), expected)


def test_device_rates_distinguish_singular_from_ill_conditioned_inputs(spark):
    n = 10**9
    rows = records(
        "fc_level pc_pv wap_pv app_pv amount",
        *[
            ("a", pc, wap, pc + wap, 5)
            for pc, wap in [(n + 1, 3), (7, n + 2), (n, n), (11, 13)]
        ],
        *[
            ("b", *views, np.dot(views, [1, 2, 3]))
            for views in [(n + 1, n, n), (n, n + 1, n), (n, n, n + 1)]
        ],
        ("c", 0, 0, 0, 5),
        ("d", 1, None, 1, 5),
    )
    null_fit = (None,) * 4
    expected = [
        ("a", 4, *null_fit),
        ("b", 3, 1000.0, 2000.0, 3000.0, 1.0),
        ("c", 1, *null_fit),
    ]
    assert_rows_equal(fit_device_rates(table(spark, "earnings", rows)), expected)


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def fit_reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 6, replace=False),
        None,
    )
    while not np.array_equal(
        labels,
        new_labels := ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1),
    ):
        labels = new_labels
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_clustering_cost_and_are_numbered_by_size(
    spark, sample_data, scale
):
    segments = run_publisher_segments(spark, str(sample_data / scale)).toPandas()
    points = segments[PROFILE_SHARE_COLUMNS].to_numpy()
    reference_cost = min(
        clustering_cost(points, fit_reference_k_means(points, seed))
        for seed in range(10)
    )
    assert clustering_cost(points, segments.segment.to_numpy()) <= 1.1 * reference_cost
    sizes = segments.groupby("segment").user_id.agg(["count", "min"])
    sorted_sizes = sizes.sort_values(["count", "min"], ascending=[False, True])
    assert list(sorted_sizes.index) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("shapes", [1, 4, 6, 7])
def test_identical_profiles_share_segment_and_no_segment_is_empty(spark, shapes):
    desktop_views = [0] * 300 + list(range(shapes))
    rows = [
        {"user_id": user, "pv": 100_000, "pc_pv": views}
        for user, views in enumerate(desktop_views)
    ]
    assignments = set(
        collect_rows(
            segment_publishers(table(spark, "earnings", rows)), "pc_share", "segment"
        )
    )
    assert len(assignments) == shapes
    assert {segment for _, segment in assignments} == set(range(1, min(shapes, 6) + 1))


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_traffic_index_reproduces_daily_views(spark, data_dir, messy_data, tables):
    input_dir = data_dir if tables == "sample" else messy_data
    daily_index = (
        run_like_for_like_traffic_index(spark, input_dir)
        .toPandas()
        .set_index("dt")
        .sort_index()
    )
    views_sql = "SELECT user_id, dt, sum(pv)::BIGINT AS views FROM tiered_activity WHERE user_id IS NOT NULL GROUP BY ALL"
    user_days = query_duckdb(input_dir, f"{views_sql} HAVING views > 0").to_pandas()
    user_days["weight"] = user_days["dt"].map(daily_index.traffic_index)
    by_user = user_days.groupby("user_id")
    user_days["fitted"] = (
        by_user.views.transform("sum")
        / by_user.weight.transform("sum")
        * user_days.weight
    )
    per_day = user_days.groupby("dt").agg(
        count=("views", "size"), views=("views", "sum"), fitted=("fitted", "sum")
    )
    assert (
        daily_index[["publisher_num", "pv"]].values.tolist()
        == per_day[["count", "views"]].values.tolist()
    )
    assert np.allclose(per_day.fitted, per_day.views, rtol=1e-9)
    assert math.isclose(daily_index.traffic_index.mean(), 1)


def test_traffic_index_handles_low_overlap_and_disconnected_days(spark):
    low_overlap = [
        (1, 0, 10**7),
        (1, 1, 2 * 10**7),
        (2, 1, 1),
        (2, 2, 3),
        (3, 2, 10**6),
        (3, 3, 5 * 10**5),
    ]
    user_days = [*low_overlap, (4, 8, 1), (4, 9, 4), (5, 20, 7)]
    rows = [
        {"user_id": user, "dt": add_days("20181001", day), "pv": views}
        for user, day, views in user_days
    ]
    indexes = [
        row.traffic_index
        for row in sorted(
            traffic_index(table(spark, "tiered_activity", rows)).collect()
        )
    ]
    assert indexes == pytest.approx([1 / 3, 2 / 3, 2, 1, 0.4, 1.6, 1], rel=1e-7)


def test_uplift_recovers_injected_effect_despite_trend_and_selection_bias(spark):
    rng = np.random.default_rng(8)
    approvals, snapshots = [], []
    for user in range(600):
        base_rate = (2, 12)[user % 2]
        approved_on = int(rng.integers(15, 25)) if rng.random() < base_rate / 20 else 99
        approvals += [
            {"user_id": user, "dt": add_days("20180901", approved_on), "if_access": 1}
        ] * (approved_on < 99)
        snapshots += [
            {
                "user_id": user,
                "dt": add_days("20180901", day),
                "audit_status": "3" if day >= approved_on else "1",
                "published_paper_num": int(
                    rng.poisson(base_rate + day / 10 + (day > approved_on))
                ),
            }
            for day in range(40)
        ]
    estimate = estimate_approval_uplift(
        table(spark, "user_stat", approvals),
        table(spark, "activity", snapshots + snapshots[:999]),
    )
    by_week = {row.week_start: row for row in estimate.collect()}
    overall = by_week.pop(None)
    assert (
        overall.approved_num
        == len(approvals)
        == sum(week.approved_num for week in by_week.values())
    )
    assert overall.papers_after - overall.papers_before > 30
    assert abs(overall.uplift - 14) < 3 * overall.standard_error < 6


def test_injected_fraud_scores_highest_with_expected_signal(spark):
    rng = np.random.default_rng(9)

    def make_daily_row(user: int, offset: int) -> dict:
        views = int(rng.lognormal(8, 0.3))
        device_views = dict(
            zip(
                ["pc_pv", "wap_pv", "app_pv"],
                rng.multinomial(views, rng.dirichlet([9, 9, 12])),
            )
        )
        measures = {"pv": views, "amount": views // 200, "published_paper_num": 2}
        return {
            "user_id": user,
            "dt": add_days("20181001", offset),
            **measures,
            **device_views,
        }

    activity = [
        make_daily_row(user, offset) for user in range(40) for offset in range(10)
    ]
    earnings = [dict(row) for row in activity]
    earnings[0] |= {"pc_pv": 0, "wap_pv": earnings[0]["pv"], "app_pv": 0}
    activity[10]["pv"] //= 50
    earnings[20] |= {"pv": 2, "pc_pv": 2, "wap_pv": 0, "app_pv": 0, "amount": None}
    scores = compute_fraud_scores(
        table(spark, "earnings", earnings),
        table(spark, "tiered_activity", activity[:-1]),
    )
    assert scores.where("fraud_score >= 0").count() == len(earnings)
    top_scores = scores.orderBy(F.desc("fraud_score")).limit(2)
    assert_rows_equal(
        top_scores.select("user_id", "main_signal"),
        [(0, "wap_share"), (1, "unmeasured_views")],
    )


def test_median_regression_converges_or_raises_at_iteration_limit(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.random(2000) * 5
    training_df = make_df(
        spark, "x double, y double", zip(x, 1 + 2 * x + rng.lognormal(size=2000))
    )
    default_fit, strict_fit = (
        fit_median_regression(training_df, ["x"], "y", MEDIAN_TOLERANCE * factor)
        for factor in (1, 0.01)
    )
    max_diff, fraction_above = training_df.select(
        F.max(F.abs(default_fit - strict_fit)),
        F.avg((F.col("y") > default_fit).cast("int")),
    ).first()
    assert max_diff < 0.005 and fraction_above == pytest.approx(0.5, abs=0.01)
    monkeypatch.setattr(learning, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError):
        fit_median_regression(training_df, ["x"], "y")


def test_high_fraud_scores_predict_fines_on_holdout_data(spark, sample_data):
    scores = run_traffic_fraud_scores(spark, str(sample_data / "sf0.01")).toPandas()
    fined = label_upcoming_fines(scores, sample_data / "sf0.01")
    assert (
        fined[scores.fraud_score > scores.fraud_score.quantile(0.9)].mean()
        > 1.5 * fined.mean()
    )


def label_upcoming_fines(scores: pd.DataFrame, data_dir) -> pd.Series:
    fines = query_duckdb_rows(data_dir, "SELECT user_id, dt FROM penalties")
    positive_keys = Counter(
        (user, add_days(dt, -offset)) for user, dt in fines for offset in range(6)
    )
    return pd.Series(
        [key in positive_keys for key in zip(scores.user_id, scores["dt"])]
    )


def test_high_fraud_scores_predict_fines_on_data_used_to_tune_damping(spark, data_dir):
    scores = run_traffic_fraud_scores(spark, data_dir).toPandas()
    fined = label_upcoming_fines(scores, data_dir)
    assert (
        fined[scores.fraud_score > scores.fraud_score.quantile(0.9)].mean()
        > 2 * fined.mean()
    )
    assert (
        fined[scores.fraud_score > scores.fraud_score.quantile(0.995)].mean()
        > 4 * fined.mean()
    )
