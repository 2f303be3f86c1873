"""DuckDB reference queries for the summary and trend reports."""

from kerbline.plans.inputs_sql import (
    SEASON_NAME,
    IS_SERIOUS,
    WITH_LABELLED,
    WITH_LOCATIONS,
    WITH_MERGED,
)

CASUALTY_AGGREGATES = """coalesce(sum(number_of_persons_injured), 0)::BIGINT AS injured,
    coalesce(sum(number_of_persons_killed), 0)::BIGINT AS killed"""

SEVERITY_BY_BOROUGH = f"""{WITH_MERGED}
SELECT borough, accident_severity, count(DISTINCT collision_id) AS crashes, count(*) AS people
FROM merged GROUP BY ALL"""

SEVERITY_CUBE = f"""{WITH_LOCATIONS}
SELECT borough, {SEASON_NAME} AS season_name, accident_severity, count(*) AS crashes, {CASUALTY_AGGREGATES}
FROM locations GROUP BY CUBE (borough, season_name, accident_severity) HAVING count(*) > 0"""

FACTOR_RATES = f"""{WITH_LOCATIONS},
named AS (
    SELECT borough, {IS_SERIOUS} AS serious, avg(({IS_SERIOUS})::INT) OVER (PARTITION BY borough) AS usual,
        unnest(list_distinct([contributing_factor_vehicle_1, contributing_factor_vehicle_2])) AS factor
    FROM locations
)
SELECT borough, factor, count(*) AS crashes, count(*) FILTER (serious) AS serious_crashes,
    avg(serious::INT) AS serious_share, serious_share / nullif(usual, 0) AS lift
FROM named WHERE factor <> 'Unspecified' GROUP BY borough, factor, usual"""

PERSON_PROFILE = f"""{WITH_MERGED}
SELECT person_type, person_sex, floor(person_age / 10)::BIGINT * 10 AS age_band, count(*) AS people,
    count(DISTINCT collision_id) AS crashes, count(*) FILTER (accident_severity = 'Fatal') AS in_fatal,
    count(*) FILTER ({IS_SERIOUS}) AS in_serious, in_serious / count(*) AS serious_share
FROM merged GROUP BY 1, 2, 3"""

MONTHLY_TREND = f"""{WITH_LOCATIONS},
dated AS (SELECT *, date_trunc('month', crash_date)::DATE AS month_start FROM locations),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
),
totals AS (
    SELECT borough, month_start, count(collision_id) AS crashes,
        count(*) FILTER ({IS_SERIOUS}) AS serious_crashes, {CASUALTY_AGGREGATES}
    FROM (FROM (SELECT DISTINCT borough FROM dated), months) LEFT JOIN dated USING (borough, month_start)
    GROUP BY ALL
)
SELECT own.*, earlier.crashes AS crashes_year_before,
    (own.crashes - earlier.crashes) / nullif(earlier.crashes, 0) AS yearly_change
FROM totals own LEFT JOIN totals earlier
    ON earlier.borough = own.borough AND earlier.month_start = own.month_start - INTERVAL 1 YEAR"""

DAILY_ROLLING_MEANS = f"""{WITH_LABELLED},
days AS (
    SELECT unnest(generate_series(min(crash_date), max(crash_date), INTERVAL 1 DAY))::DATE AS crash_date
    FROM labelled
),
series AS (SELECT crash_date, count(collision_id) AS n FROM days LEFT JOIN labelled USING (crash_date) GROUP BY 1)
SELECT crash_date, n AS crashes,
    CASE WHEN count(*) OVER last_week = 7 THEN avg(n) OVER last_week END AS mean_7_days,
    CASE WHEN count(*) OVER before = 28 THEN avg(n) OVER before END AS mean_prior_28_days,
    n / nullif(mean_prior_28_days, 0) AS ratio_to_prior
FROM series
WINDOW last_week AS (ORDER BY crash_date ROWS 6 PRECEDING),
    before AS (ORDER BY crash_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

WEEKLY_PROFILE = f"""{WITH_LABELLED}
SELECT weekday::INT AS day_of_week, clock_hour::INT AS hour_of_day, (weekday >= 5)::INT AS is_weekend,
    count(collision_id) AS crashes,
    count(*) FILTER (accident_severity = 'Fatal') AS fatal,
    count(*) FILTER (accident_severity = 'Major Injury') AS major_injury,
    count(*) FILTER (accident_severity = 'Minor Injury') AS minor_injury,
    count(*) FILTER (accident_severity = 'No Injury') AS no_injury,
    avg(({IS_SERIOUS})::INT) AS serious_share
FROM (FROM range(7) d (weekday), range(24) h (clock_hour))
LEFT JOIN labelled ON weekday = isodow(crash_date) - 1 AND clock_hour = hour(crash_time::TIME)
GROUP BY weekday, clock_hour"""
