"""Weighted allocation: fractional shares subject to caps, and integer seats by the Sainte-Lague method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)


def allocate_capped_shares(
    df: DataFrame, amount: Column, weight: Column, cap: Column, key: str
) -> DataFrame:
    """Add a ``share`` column that splits ``amount`` by weight, redistributing any excess over a cap to other rows.

    Uses water-filling: rows saturate in order of cap per unit weight. Capping the next row raises the level (share
    per unit weight) of the rest if that row is saturated and lowers it otherwise, so the maximum is the final level.
    """
    fill_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), key)
    remaining = amount - zeroifnull(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    uncapped_weight = (
        F.sum(weight).over(Window.partitionBy())
        - F.sum(weight).over(fill_window)
        + weight
    )
    levels_df = df.withColumn(
        "_level", when(weight > 0, try_divide(remaining, uncapped_weight))
    )
    level = zeroifnull(F.max("_level").over(Window.partitionBy()))
    return levels_df.withColumn(
        "share", least(cap.cast("double"), weight * level)
    ).drop("_level")


def allocate_sainte_lague(
    df: DataFrame, votes: str, total_seats: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``seats`` column, apportioning ``total_seats`` within each ``by`` group by the Sainte-Lague method.

    The highest quotients (votes / 1, 3, 5, ...) get one seat each, with ties broken by the smaller ``key``. This is
    equivalent to scaling votes by a common factor and rounding, which changes the total by less than the number of
    parties (rows). All but a few seats per party are therefore guaranteed, and only the quotients for those few are
    ranked, regardless of ``total_seats``.
    """
    window = Window.partitionBy(*by)
    vote_share = zeroifnull(try_divide(votes, F.sum(votes).over(window)))
    num_parties = count("*").over(window)
    bounds_df = df.withColumns(
        {
            "_sure": greatest(
                lit(0), floor(vote_share * (col(total_seats) - num_parties) + 0.5)
            ),
            "_most": floor(vote_share * (col(total_seats) + num_parties) + 0.5) + 1,
        }
    )
    candidates_df = bounds_df.withColumn(
        "_open", col(total_seats) - F.sum("_sure").over(window)
    )
    candidates_df = candidates_df.withColumn(
        "_seat", explode(sequence(col("_sure") + 1, "_most"))
    )
    quotient = col(votes) / (2 * col("_seat") - 1)
    ranked_df = candidates_df.withColumn(
        "_won", row_number().over(window.orderBy(quotient.desc(), key)) <= col("_open")
    )
    return ranked_df.groupBy(*df.columns).agg(
        (F.max("_sure") + count_if("_won")).alias("seats")
    )
