"""Forecasts of monthly article volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.defaults import STUDY_YEARS
from presslens.functions.numbers import sum_if
from presslens.operators.volume import monthly_series


def forecast_monthly_volume(
    articles: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    decay: float = 0.6,
    seasonal_prior: float = 300.0,
) -> DataFrame:
    """Forecast each month of the last year from earlier years, alongside its ``actual`` count.

    Each language's yearly total is fitted with a weighted linear trend, where a year's weight is
    ``decay`` times that of the next. The total is allocated to months by their historical shares,
    smoothed towards uniform with a total pseudocount of ``seasonal_prior``, because peaks in
    low-volume languages are mostly noise.
    """
    *past_years, target_year = sorted(years)
    if not past_years:
        raise ValueError("a forecast needs at least two years")
    coefficients = _trend_coefficients(past_years, target_year, decay)
    coefficient = F.map_from_arrays(F.lit(past_years), F.lit(coefficients))[
        F.col("year")
    ]
    is_past = F.col("year") < target_year
    monthly_stats = (
        monthly_series(articles, years)
        .groupBy("language", "month")
        .agg(
            sum_if(~is_past).alias("actual"),
            sum_if(is_past).alias("past_in_month"),
            sum_if(is_past, "n_year").alias("past"),
            F.sum(coefficient * F.col("n_year")).alias("trend"),
        )
    )
    share = (F.col("past_in_month") + seasonal_prior / 12) / (
        F.col("past") + seasonal_prior
    )
    forecast = F.greatest("trend", F.lit(0.0)) * share
    return monthly_stats.filter(F.col("past") > 0).select(
        "language", "month", "actual", forecast.alias("forecast")
    )


def _trend_coefficients(
    past_years: Sequence[int], target_year: int, decay: float
) -> list[float]:
    """Return each past total's coefficient in the weighted least squares target-year forecast.

    They are rounded to multiples of 2**-20, so their products with counts sum exactly in any order.
    """
    weights = [decay ** (target_year - year) for year in past_years]
    mean_year = sum(weight * year for weight, year in zip(weights, past_years)) / sum(
        weights
    )
    sum_squares = sum(
        weight * (year - mean_year) ** 2 for weight, year in zip(weights, past_years)
    )
    slope_factor = (
        (target_year - mean_year) / sum_squares if len(past_years) > 1 else 0.0
    )
    coefficients = [
        w * (1 / sum(weights) + slope_factor * (year - mean_year))
        for w, year in zip(weights, past_years)
    ]
    return [round(coefficient * 2**20) / 2**20 for coefficient in coefficients]
