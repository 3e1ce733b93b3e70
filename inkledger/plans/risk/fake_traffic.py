"""Unsupervised anomaly scoring of publisher-days to detect fake traffic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import DEVICES, PAPER_COUNT_COLUMN, VIEWS
from inkledger.functions.aggregates import money_total, sum_measures
from inkledger.functions.numbers import safe_divide
from inkledger.operators.combine import union_by_name
from inkledger.operators.timelines import aggregate_entity_days
from inkledger.plans.models.learning import log_scale
from inkledger.sources.inputs import read_inputs
from inkledger.sources.workspace import materialize

# Distance between the first and ninth deciles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# Resolution and range of the histogram used to estimate deciles. Out-of-range values are clipped to the outer bins.
_BINS_PER_UNIT = 200
_HISTOGRAM_BOUND = 50

# Lower bounds on the spread of share and log-ratio signals. Without them, any deviation in
# a low-variance signal would dominate the score.
_MIN_SHARE_SPREAD = 0.05
_MIN_LOG_SPREAD = 0.25

# Z-scores above this rarely occur by chance and are damped logarithmically. A single extreme signal usually
# indicates missing data, whereas purchased traffic affects several signals at once.
_DAMPING_THRESHOLD = 4.0

# View count at which a day's score is halved. Low-traffic days have noisy ratios and earn little.
_HALF_WEIGHT_VIEWS = 500


def _build_fraud_signals() -> dict[str, tuple[Column, float]]:
    """Return each signal's expression and minimum spread. Higher is more suspicious; null means unknown."""
    log_views = log_scale(F.col("pv"))
    paid_amount = F.when(F.col("amount") > 0, F.col("amount").cast("double"))

    def log_views_ratio(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), log_views - log_scale(F.col(name)))

    def subtract_publisher_mean(value: Column) -> Column:
        return value - F.avg(value).over(Window.partitionBy("user_id"))

    shares = {device: safe_divide(f"{device}_pv", "pv") for device in DEVICES}
    return {
        "view_surge": (subtract_publisher_mean(log_views), _MIN_LOG_SPREAD),
        "views_per_article": (log_views_ratio("papers"), _MIN_LOG_SPREAD),
        "unmeasured_views": (log_views_ratio("measured_pv"), _MIN_LOG_SPREAD),
        "cheap_views": (log_views - F.log(paid_amount), _MIN_LOG_SPREAD),
        **{
            f"{device}_share": (share, _MIN_SHARE_SPREAD)
            for device, share in shares.items()
        },
        **{
            f"{device}_shift": (subtract_publisher_mean(share), _MIN_SHARE_SPREAD)
            for device, share in shares.items()
        },
    }


def _compute_deciles(
    daily_signals: DataFrame, signal_names: list[str]
) -> dict[str, list[float]]:
    """Estimate each signal's p10, p50 and p90 from a histogram, which unlike a sketch is independent of row order."""
    clipped_value = F.least(
        F.greatest("value", F.lit(-_HISTOGRAM_BOUND)), F.lit(_HISTOGRAM_BOUND)
    )
    histogram = (
        daily_signals.select(
            F.posexplode(F.array(*signal_names)).alias("signal", "value")
        )
        .dropna()
        .groupBy(
            "signal",
            (F.rint(clipped_value * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias("bin"),
        )
        .count()
    )
    deciles = histogram.groupBy("signal").agg(
        F.percentile("bin", [0.1, 0.5, 0.9], F.col("count"))
    )
    return {signal_names[index]: values for index, values in deciles.collect()}


def _damp_deviation(z_score: Column) -> Column:
    damped = _DAMPING_THRESHOLD + F.log(z_score / _DAMPING_THRESHOLD) / 2
    return F.when(z_score > _DAMPING_THRESHOLD, damped).otherwise(z_score)


def compute_fraud_scores(earnings: DataFrame, tiered_activity: DataFrame) -> DataFrame:
    """Compute a ``fraud_score`` and its ``main_signal`` for each publisher-day with paid views.

    Each signal is converted to a robust z-score, with the median and spread estimated from deciles so that fraud
    does not skew them. The score is the view-weighted L2 norm of the damped positive z-scores. Typical days score
    1 or 2; a score of 5 warrants review and takes several signals to reach.
    """
    measured_traffic = tiered_activity.select(
        "user_id",
        "dt",
        F.col("pv").alias("measured_pv"),
        F.col(PAPER_COUNT_COLUMN).alias("papers"),
    )
    aggregations = {"amount": money_total()} | sum_measures(
        [*VIEWS, "measured_pv", "papers"]
    )
    signals = _build_fraud_signals()
    days_with_views = aggregate_entity_days(
        union_by_name([earnings, measured_traffic]), "user_id", aggregations
    ).where(F.col("pv") > 0)
    daily_signals = materialize(
        days_with_views.select(
            "user_id",
            "dt",
            "pv",
            "amount",
            *(expr.alias(name) for name, (expr, _) in signals.items()),
        ),
        "signals",
    )
    deciles = _compute_deciles(daily_signals, list(signals))

    def positive_z_score(name: str) -> Column:
        p10, median, p90 = deciles.get(name, (0.0, 0.0, 0.0))
        spread = max((p90 - p10) / _NORMAL_INTERDECILE_RANGE, signals[name][1])
        return F.greatest((F.col(name) - median) / spread, F.lit(0.0))

    max_z_score = F.greatest(*signals)
    weight = F.col("pv") / (F.col("pv") + float(_HALF_WEIGHT_VIEWS))
    return daily_signals.withColumns(
        {name: positive_z_score(name) for name in signals}
    ).select(
        "user_id",
        "dt",
        "pv",
        "amount",
        (
            weight * F.sqrt(sum(_damp_deviation(F.col(name)) ** 2 for name in signals))
        ).alias("fraud_score"),
        F.when(
            max_z_score > 0,
            F.coalesce(*(F.when(F.col(name) == max_z_score, name) for name in signals)),
        ).alias("main_signal"),
    )


def run_traffic_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score publisher-days for likely fake traffic based on views, device mix, articles and earnings."""
    return compute_fraud_scores(
        *read_inputs(spark, data_dir, "earnings", "tiered_activity")
    )
