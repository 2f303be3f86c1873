"""Gap-filled crash time series. Rows are aggregated first, so only the counts are joined to the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lag,
    lit,
    make_date,
    sequence,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from kerbline.functions.dates import SATURDAY, day_of_week, hour_of_day
from kerbline.functions.severity import SEVERITIES, is_serious
from kerbline.operators.summaries import casualty_totals
from kerbline.schemas import SEVERITY_COLUMN
from kerbline.sources.scratch import materialize_with_metrics

DAYS_PER_WEEK = 7
BASELINE_DAYS = 28
HOURS_PER_DAY = 24

_BLOCK_DAYS = 512


def count_daily_crashes(crashes: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(day_no, crash_date, crashes)`` for each day from the first to the last crash, and the day count."""
    counts, date_range = materialize_with_metrics(
        crashes.groupBy("crash_date").agg(count("*").alias("crashes")),
        first=coalesce(unix_date(F.min("crash_date")), lit(0)),
        days=coalesce(datediff(F.max("crash_date"), F.min("crash_date")) + 1, lit(0)),
    )
    day_no = col("id").cast("int")
    calendar = crashes.sparkSession.range(date_range["days"]).select(
        day_no.alias("day_no"),
        date_from_unix_date(day_no + date_range["first"]).alias("crash_date"),
    )
    return (
        calendar.join(counts, "crash_date", "left").fillna(0, ["crashes"]),
        date_range["days"],
    )


def compute_rolling_means(crashes: DataFrame) -> DataFrame:
    """Compute daily crash counts, their 7-day rolling mean, and their ratio to the mean of the prior 28 days.

    A single mistyped year can stretch the series over millennia, so the window is partitioned into blocks.
    The 28 days preceding each block are replicated into it so that the lookback stays within the partition.
    """
    daily_counts, _ = count_daily_crashes(crashes)
    day_no = col("day_no")
    current_block, lookahead_block = (
        floor((day_no + offset) / _BLOCK_DAYS) for offset in (0, BASELINE_DAYS)
    )
    block_window = Window.partitionBy("block").orderBy(day_no)
    weekly_mean = avg("crashes").over(block_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
    baseline_mean = avg("crashes").over(block_window.rowsBetween(-BASELINE_DAYS, -1))
    return (
        daily_counts.withColumn(
            "block", explode(sequence(current_block, lookahead_block))
        )
        .withColumn("mean_7_days", when(day_no >= DAYS_PER_WEEK - 1, weekly_mean))
        .withColumn("mean_prior_28_days", when(day_no >= BASELINE_DAYS, baseline_mean))
        .filter(col("block") == current_block)
        .withColumn("ratio_to_prior", try_divide("crashes", "mean_prior_28_days"))
        .drop("day_no", "block")
    )


def compute_monthly_trend(locations: DataFrame) -> DataFrame:
    """Count crashes and casualties per borough and month over the full date range, with year-over-year change."""
    month = col("month_start")
    counts, month_range = materialize_with_metrics(
        locations.groupBy(
            "borough", trunc("crash_date", "month").alias("month_start")
        ).agg(
            count("*").alias("crashes"),
            count_if(is_serious()).alias("serious_crashes"),
            *casualty_totals(),
        ),
        first=F.min(year(month) * 12 + F.month(month) - 1),
        last=F.max(year(month) * 12 + F.month(month) - 1),
    )
    month_numbers = sequence(
        *(lit(month_range[bound]).cast("int") for bound in ("first", "last"))
    )
    months = transform(
        month_numbers,
        lambda n: make_date(floor(n / 12).cast("int"), n % 12 + 1, lit(1)),
    )
    calendar = (
        counts.select("borough").distinct().withColumn("month_start", explode(months))
    )
    prior_year_crashes = col("crashes_year_before")
    return (
        calendar.join(counts, ["borough", "month_start"], "left")
        .fillna(0)
        .withColumn(
            "crashes_year_before",
            lag("crashes", 12).over(Window.partitionBy("borough").orderBy(month)),
        )
        .withColumn(
            "yearly_change",
            try_divide(col("crashes") - prior_year_crashes, prior_year_crashes),
        )
    )


def compute_weekly_profile(crashes: DataFrame) -> DataFrame:
    """Count labelled crashes by severity for each of the 168 hours of the week."""
    severity_filters = {
        name.lower().replace(" ", "_"): col(SEVERITY_COLUMN) == name
        for name in SEVERITIES
    }
    hour_of_week = day_of_week("crash_date") * HOURS_PER_DAY + hour_of_day("crash_time")
    counts = crashes.groupBy(hour_of_week.alias("id")).agg(
        count("*").alias("crashes"),
        *(count_if(cond).alias(name) for name, cond in severity_filters.items()),
    )
    weekday = floor(col("id") / HOURS_PER_DAY).cast("int")
    return (
        crashes.sparkSession.range(DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1)
        .join(counts, "id", "left")
        .fillna(0)
        .select(
            weekday.alias("day_of_week"),
            (col("id") % HOURS_PER_DAY).cast("int").alias("hour_of_day"),
            (weekday >= SATURDAY).cast("int").alias("is_weekend"),
            "crashes",
            *severity_filters,
            try_divide(col("fatal") + col("major_injury"), "crashes").alias(
                "serious_share"
            ),
        )
    )
