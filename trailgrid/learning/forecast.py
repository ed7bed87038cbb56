"""Forecasting a year of workday traffic by month and hour."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailgrid.city import CITY_BOX
from trailgrid.functions.clock import is_workday, start_of_day, month_start
from trailgrid.functions.geometry import in_box
from trailgrid.model import TRAJECTORY_KEYS, Box
from trailgrid.session import create_local_dataframe
from trailgrid.sources.tables import read_table

HALF_LIFE_MONTHS = 4.0
# Data before a gap of more than this many years is assumed to come from reset device clocks.
MAX_GAP_YEARS = 2


def traffic_by_month_and_hour(
    fixes: DataFrame, last_year: int, box: Box = CITY_BOX
) -> DataFrame:
    """Count distinct workday trajectories in ``box`` through ``last_year``, as ``month, hour, n``."""
    end_ts = start_of_day(date(last_year + 1, 1, 1))
    return (
        fixes.filter(in_box(box) & is_workday() & (F.col("ts") < end_ts))
        .groupBy(month_start().alias("month"), F.hour("ts").alias("hour"))
        .agg(F.count_distinct(*TRAJECTORY_KEYS).alias("n"))
    )


def find_history_start_year(years: Iterable[int], before: int) -> int:
    """Return the first year of the latest run of ``years`` that precedes ``before``.

    A gap of more than ``MAX_GAP_YEARS`` missing years starts a new run.
    """
    prior_years = sorted({year for year in years if year < before} or {before - 1})
    run_starts = [
        curr for prev, curr in pairwise(prior_years) if curr - prev - 1 > MAX_GAP_YEARS
    ]
    return max([prior_years[0], *run_starts])


def forecast_year(fixes: DataFrame, year: int, box: Box = CITY_BOX) -> DataFrame:
    """Return actual traffic for each month and hour of ``year``, with a forecast from prior years.

    The forecast is the product of the recent traffic per workday, the number of workdays in the
    month, the month's seasonal factor and the hour's share of daily traffic. Spark aggregates the
    fixes to 288 counts per year, and the factors are fitted to those on the driver.
    """
    traffic_rows = traffic_by_month_and_hour(fixes, year, box).collect()
    years = range(
        find_history_start_year((row.month.year for row in traffic_rows), year),
        year + 1,
    )
    counts = np.zeros((len(years), 12, 24), dtype=np.int64)
    for month, hour, n in traffic_rows:
        if month.year in years:
            counts[month.year - years.start, month.month - 1, hour] = n

    months = np.datetime64(f"{years.start:04d}-01") + np.arange(
        len(years) * 12
    ).reshape(-1, 12)
    workdays = np.busday_count(months, months + 1)
    history = counts[:-1]
    workday_rates = history.sum(axis=2) / workdays[:-1]
    seasonal_factors = _estimate_seasonal_factors(workday_rates)
    hour_shares = history.sum(axis=(0, 1)) / max(history.sum(), 1)
    forecast = np.outer(
        _estimate_recent_level(workday_rates, seasonal_factors)
        * seasonal_factors
        * workdays[-1],
        hour_shares,
    )

    rows = [
        (
            months[-1, month].item(),
            hour,
            int(counts[-1, month, hour]),
            float(forecast[month, hour]),
        )
        for month, hour in np.ndindex(12, 24)
    ]
    return create_local_dataframe(
        fixes.sparkSession,
        rows,
        "month date, hour int, actual_n bigint, forecast_n double",
    )


def _estimate_seasonal_factors(rates: np.ndarray) -> np.ndarray:
    """Estimate monthly seasonal factors from the residuals of each year's linear trend.

    The factors shrink towards 1 the less the latest year's residuals resemble those of prior years.
    """
    observed_rates = rates[rates.sum(axis=1) > 0]
    if len(observed_rates) < 2:
        return np.ones(12)
    months = np.arange(12)
    slopes, intercepts = np.polyfit(months, observed_rates.T, 1)
    residuals = observed_rates - np.outer(slopes, months) - intercepts[:, None]
    prior = residuals[:-1].sum(axis=0)
    latest = residuals[-1]
    cosine_similarity = (
        prior @ latest / (np.linalg.norm(prior) * np.linalg.norm(latest) or 1.0)
    )
    seasonal_pattern = residuals.sum(axis=0) / observed_rates.mean(axis=1).sum()
    return np.maximum(1 + max(cosine_similarity, 0.0) ** 2 * seasonal_pattern, 0.0)


def _estimate_recent_level(rates: np.ndarray, seasonal_factors: np.ndarray) -> float:
    """Return the seasonally adjusted, exponentially weighted mean since the first month with data."""
    series = rates.ravel()
    weights = 0.5 ** (np.arange(len(series))[::-1] / HALF_LIFE_MONTHS) * (
        series.cumsum() > 0
    )
    return series @ weights / (np.tile(seasonal_factors, len(rates)) @ weights or 1.0)


def forecast_city_traffic(
    spark: SparkSession, data_dir: str, year: int = 2009
) -> DataFrame:
    """Forecast the city's workday traffic for a year and compare it with the actual traffic."""
    return forecast_year(read_table(spark, data_dir, "fixes"), year)
