"""Estimate revenue per thousand views (RPM) for each device from settlement data."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from math import prod

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import DEVICE_VIEWS, DEVICES, has_known_tier
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import DOUBLE, LONG, TEXT, build_schema

_RATES_SCHEMA = build_schema(
    fc_level=TEXT,
    row_count=LONG,
    **{f"{device}_rate": DOUBLE for device in DEVICES},
    r_squared=DOUBLE,
)

# If the normalized Gram determinant is below this threshold, rounding errors in the sums could affect the rates.
_MIN_DETERMINANT_RATIO = 1e-4


def fit_device_rates(earnings: DataFrame) -> DataFrame:
    """Return each tier's least-squares rates per thousand views by device, with the uncentered R-squared.

    A single pass sums the cross products, giving three normal equations for each of the four tiers. Tiers with
    nearly collinear device views are re-aggregated in exact decimals to determine whether the system is
    singular, in which case the rates are null.
    """
    paid_df = earnings.where(has_known_tier() & (F.col("amount") > 0)).dropna(
        subset=list(DEVICE_VIEWS)
    )
    tier_stats = _collect_cross_products(
        paid_df, views_type="double", amount_type="double"
    )
    ill_conditioned = [
        name
        for name, tier in tier_stats.items()
        if not _is_well_conditioned(_build_gram_matrix(tier))
    ]
    if ill_conditioned:
        tier_stats |= _collect_cross_products(
            paid_df.where(F.col("fc_level").isin(ill_conditioned)),
            "decimal(19,0)",
            "decimal(18,2)",
        )
    return create_small_df(
        earnings.sparkSession, map(_fit_tier_rates, tier_stats.values()), _RATES_SCHEMA
    )


def _collect_cross_products(
    paid_df: DataFrame, views_type: str, amount_type: str
) -> dict[str, Row]:
    typed_cols = {
        views_col: F.col(views_col).cast(views_type) for views_col in DEVICE_VIEWS
    }
    typed_cols["amount"] = F.col("amount").cast(amount_type)
    cross_products = (
        F.sum(typed_cols[a] * typed_cols[b]).alias(_product_column_name(a, b))
        for a, b in combinations_with_replacement(typed_cols, 2)
    )
    tier_stats_df = paid_df.groupBy("fc_level").agg(
        F.count("*").alias("row_count"), *cross_products
    )
    return {tier.fc_level: tier for tier in tier_stats_df.collect()}


def _product_column_name(a: str, b: str) -> str:
    return "_times_".join(sorted((a, b)))


def _moments(tier: Row, column: str) -> list[Fraction]:
    return [
        Fraction(tier[_product_column_name(column, views_col)])
        for views_col in DEVICE_VIEWS
    ]


def _build_gram_matrix(tier: Row) -> list[list[Fraction]]:
    return [_moments(tier, views_col) for views_col in DEVICE_VIEWS]


def _is_well_conditioned(gram: Sequence[Sequence[Fraction]]) -> bool:
    return _determinant(gram) > _MIN_DETERMINANT_RATIO * prod(
        row[i] for i, row in enumerate(gram)
    )


def _fit_tier_rates(tier: Row) -> tuple:
    """Solve a tier's normal equations using Cramer's rule with exact rational arithmetic."""
    gram = _build_gram_matrix(tier)
    rhs = _moments(tier, "amount")
    determinant = _determinant(gram)
    if determinant == 0:
        return tier.fc_level, tier.row_count, None, None, None, None
    rates = [
        _determinant([*gram[:i], rhs, *gram[i + 1 :]]) / determinant
        for i in range(len(gram))
    ]
    explained_sum_squares = sum(rate * moment for rate, moment in zip(rates, rhs))
    r_squared = explained_sum_squares / Fraction(
        tier[_product_column_name("amount", "amount")]
    )
    return (
        tier.fc_level,
        tier.row_count,
        *(float(rate * 1000) for rate in rates),
        float(r_squared),
    )


def _determinant(matrix: Sequence[Sequence[Fraction]]) -> Fraction:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def run_device_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per thousand desktop, mobile web and app views in each revenue tier."""
    return fit_device_rates(read_input(spark, data_dir, "earnings"))
