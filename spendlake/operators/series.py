"""Monthly spending of agencies over time: lasting changes and forecasts.

A series has a value per month, so however many transactions an agency has,
its series is as short as the calendar and is handled by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months that a level must last at least.
LEAST_MONTHS = 3
#: Smoothing of the level and of the months' deviations that are tried.
LEVELS, SEASONS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.8), (0.05, 0.2, 0.5)
YEAR = 12


def monthly_amounts(typed: DataFrame) -> DataFrame:
    return typed.groupBy("agency_code", "statement_year", "statement_month").agg(F.sum("amount").cast("double").alias("amount"))


def level_starts(amounts: np.ndarray) -> list[int]:
    """Positions at which a new level begins, found by dynamic programming.

    The best division minimises the squared differences from each level's mean
    plus a price per cut of 3 v ln(n), where v is half the mean squared
    difference between neighbours. Equally good divisions: the one with fewer cuts.
    """
    n = len(amounts)
    if n < 2 * LEAST_MONTHS:
        return []
    price = 1.5 * np.mean(np.diff(amounts) ** 2) * np.log(n)
    centred = amounts - amounts.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    cost, cuts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(LEAST_MONTHS, n + 1):
        starts = np.arange(end - LEAST_MONTHS + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(spread, 0) + price
        good = np.nonzero(total <= total.min() + 1e-12 * abs(squares[-1]))[0]
        at = good[np.argmin(cuts[good])]
        cost[end], begin[end], cuts[end] = total[at], at, cuts[at] + 1
    found = []
    while begin[n]:
        n = begin[n]
        found.append(int(n))
    return found[::-1]


BREAKS = "agency_code int, statement_year int, statement_month int, level_before double, level_after double"


def spending_breaks(typed: DataFrame) -> DataFrame:
    """Months in which an agency's spending moved to a lasting new level, with
    the mean monthly amount before and after. Months without rows are skipped."""

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["statement_year", "statement_month"])
        amounts = series["amount"].to_numpy(float)
        starts = level_starts(amounts)
        means = [part.mean() for part in np.split(amounts, starts)]
        found = series.iloc[starts][["agency_code", "statement_year", "statement_month"]]
        return found.assign(level_before=means[:-1], level_after=means[1:])

    return monthly_amounts(typed).groupBy("agency_code").applyInPandas(find, BREAKS)


def _smoothed(amounts: np.ndarray, level_rate: float, season_rate: float) -> tuple[float, np.ndarray]:
    """Mean squared error of each next month after the first year, and the
    forecast of the twelve months that follow, by exponential smoothing."""
    first = amounts[:YEAR]
    level = first.mean()
    season = first - level if season_rate else np.zeros(YEAR)
    errors = []
    for at in range(len(first), len(amounts)):
        month = at % YEAR
        error = amounts[at] - level - season[month]
        errors.append(error**2)
        level += level_rate * error
        season[month] += season_rate * (1 - level_rate) * error
    ahead = (len(amounts) + np.arange(YEAR)) % YEAR
    return float(np.mean(errors)) if errors else 0.0, level + season[ahead]


def next_year(amounts: np.ndarray) -> np.ndarray:
    """Forecast of the twelve months after a history, by the smoothing that
    would have told each month best from those before it. A yearly pattern is
    looked for in histories of two years or more."""
    seasons = (0.0, *SEASONS) if len(amounts) >= 2 * YEAR else (0.0,)
    return min((_smoothed(amounts, level, season) for season in seasons for level in LEVELS), key=lambda tried: tried[0])[1]


FORECAST = "agency_code int, year int, month int, forecast double, backtest_error double, naive_error double"


def spending_forecast(typed: DataFrame) -> DataFrame:
    """Each agency's spending expected in the twelve months after the latest
    month of all, and how far off the same forecast was a year ago.

    ``naive_error`` is the error of repeating the year before. Both errors are
    null for a history of a year or less.
    """
    month = F.col("statement_year") * YEAR + F.col("statement_month") - 1
    amounts = monthly_amounts(typed.where("statement_month between 1 and 12")).select("agency_code", month.alias("at"), "amount")
    last = amounts.agg(F.max("at")).first()[0]

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        history = np.zeros(last - int(series["at"].min()) + 1)
        history[last - series["at"].to_numpy()] = series["amount"]
        history = history[::-1]
        tested = naive = None
        if len(history) > YEAR:
            earlier, truth = history[:-YEAR], history[-YEAR:]
            repeated = np.append(np.zeros(YEAR), earlier)[-YEAR:]
            tested, naive = (float(np.abs(truth - guess).mean()) for guess in (next_year(earlier), repeated))
        ahead = last + 1 + np.arange(YEAR)
        return pd.DataFrame(
            {
                "agency_code": series["agency_code"].iloc[0],
                "year": ahead // YEAR,
                "month": ahead % YEAR + 1,
                "forecast": next_year(history),
                "backtest_error": tested,
                "naive_error": naive,
            }
        )

    return amounts.groupBy("agency_code").applyInPandas(forecast, FORECAST)
