"""Data quality checks that reconcile row counts and find discrepancies between sources."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, isnotnull, lit, when

from kerbline.functions.numbers import within_int_range
from kerbline.functions.severity import severity
from kerbline.operators.crashes import label_crashes
from kerbline.operators.values import compute_rounded_mean
from kerbline.schemas import INJURED, KILLED, SEVERITY_COLUMN


def _sum_counts(count: Column, condition: Column | None = None) -> Column:
    return coalesce(
        F.sum(count if condition is None else when(condition, count)), lit(0)
    )


def reconcile_merge(
    crashes: DataFrame, locations: DataFrame, person_details: DataFrame
) -> DataFrame:
    """Reconcile both sides of the merge in one summary row, using counts per collision ID instead of a join."""
    sources = {"reports": crashes, "locations": locations, "persons": person_details}
    report_count, location_count, person_count = map(col, sources)
    id_dfs = (
        df.select("collision_id", lit(name).alias("side"))
        for name, df in sources.items()
    )
    count_exprs = [count_if(col("side") == name).alias(name) for name in sources]
    counts_df = (
        reduce(DataFrame.unionByName, id_dfs).groupBy("collision_id").agg(*count_exprs)
    )
    has_id = isnotnull("collision_id")
    merged_count = when(has_id, location_count * person_count)
    return counts_df.agg(
        _sum_counts(location_count).alias("location_rows"),
        _sum_counts(person_count).alias("person_rows"),
        _sum_counts(merged_count).alias("merged_rows"),
        _sum_counts(location_count, ~has_id | (person_count == 0)).alias(
            "locations_without_persons"
        ),
        _sum_counts(person_count, ~has_id).alias("persons_without_id"),
        _sum_counts(person_count, has_id & (report_count == 0)).alias(
            "persons_unknown_crash"
        ),
        _sum_counts(
            person_count, has_id & (report_count > 0) & (location_count == 0)
        ).alias("persons_dropped_crash"),
        _sum_counts(person_count, has_id & (location_count > 0)).alias(
            "persons_matched"
        ),
        coalesce(F.max(merged_count), lit(0)).alias("largest_crash_rows"),
    )


def summarize_age_imputation(persons: DataFrame, group_column: str) -> DataFrame:
    """Return each group's missing age count and its mean age before and after imputing the overall mean."""
    age = within_int_range("person_age")
    stats_df = persons.groupBy(group_column).agg(
        F.count("*").alias("people"),
        count_if(age.isNull()).alias("missing_ages"),
        avg(age).alias("mean_before"),
        _sum_counts(age.cast("int").cast("double")).alias("whole_years"),
    )
    imputed_age_sum = col("whole_years") + col("missing_ages") * col("fill_age").cast(
        "double"
    )
    return (
        stats_df.withColumn(
            "fill_age", compute_rounded_mean(persons, "person_age").scalar()
        )
        .withColumn("mean_after", imputed_age_sum / col("people"))
        .drop("whole_years")
    )


def find_casualty_mismatches(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Return crashes whose reported casualty counts differ from the counts in their person records."""
    person_counts_df = persons.groupBy("collision_id").agg(
        F.count("*").alias("people"),
        count_if(col("person_injury") == "Injured").alias("listed_injured"),
        count_if(col("person_injury") == "Killed").alias("listed_killed"),
    )
    reported_df = label_crashes(crashes).select(
        "collision_id",
        col(INJURED).alias("reported_injured"),
        col(KILLED).alias("reported_killed"),
        col(SEVERITY_COLUMN).alias("reported_severity"),
    )
    return (
        reported_df.join(person_counts_df, "collision_id", "left")
        .fillna(0, ["people", "listed_injured", "listed_killed"])
        .filter(
            "reported_injured != listed_injured OR reported_killed != listed_killed"
        )
        .withColumn("listed_severity", severity("listed_killed", "listed_injured"))
    )
