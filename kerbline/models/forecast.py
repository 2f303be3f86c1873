"""Forecasting of daily crash counts from trend, day of week and yearly seasonality."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, greatest, lit, sin, sqrt

from kerbline.functions.dates import day_of_week

# A whole number of weeks, so every day of the week is equally represented in the holdout.
HOLDOUT_DAYS = 364

YEAR_DAYS = 365.25
YEARLY_HARMONICS = 3


def _calendar_terms() -> list[Column]:
    years = col("day_no") / YEAR_DAYS
    weekday_dummies = [
        (day_of_week("crash_date") == day).cast("double") for day in range(1, 7)
    ]
    angles = [
        years * (2 * math.pi * harmonic) for harmonic in range(1, YEARLY_HARMONICS + 1)
    ]
    return [years, *weekday_dummies, *map(sin, angles), *map(cos, angles)]


def forecast_holdout(
    series_df: DataFrame, num_days: int, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the last ``holdout_days`` of a gap-free series with a ``forecast`` fitted on the earlier days only.

    Counts are square-root transformed to stabilise their variance and reduce the influence of outliers such as storm
    days. The result is empty if the series is shorter than twice the holdout.
    """
    if num_days < 2 * holdout_days:
        return series_df.select(
            "crash_date", "crashes", lit(0.0).alias("forecast")
        ).limit(0)
    is_holdout = col("day_no") >= num_days - holdout_days
    features_df = series_df.withColumns(
        {
            "features": array_to_vector(array(*_calendar_terms())),
            "label": sqrt("crashes"),
        }
    )
    model = LinearRegression(solver="normal").fit(features_df.filter(~is_holdout))
    forecast = F.pow(greatest("prediction", lit(0.0)), 2)
    return model.transform(features_df.filter(is_holdout)).select(
        "crash_date", "crashes", forecast.alias("forecast")
    )
