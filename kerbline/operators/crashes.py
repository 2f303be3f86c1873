"""Validate and normalize crash reports and assign them to boroughs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from kerbline.functions.columns import reusable
from kerbline.functions.dates import is_clock_time, parse_date, parse_time
from kerbline.functions.predicates import (
    CITY_BBOX,
    BoundingBox,
    all_of,
    all_present,
    any_present,
    none_in,
    not_all_equal,
    within_box,
)
from kerbline.functions.severity import severity
from kerbline.operators.containment import ShapeIndex, index_shapes
from kerbline.operators.shapes import reproject_to_degrees
from kerbline.operators.values import recode, truncate_to_int
from kerbline.schemas import (
    FACTOR_COLUMNS,
    INJURED,
    KILLED,
    LOCATION_DATA_SCHEMA,
    SEVERITY_COLUMN,
)

UNSPECIFIED = "Unspecified"

# Form codes that appear in place of a contributing factor.
INVALID_FACTOR_CODES = ("80", "1")

# Known misspellings of contributing factors, mapped to their canonical spelling.
FACTOR_SPELLINGS = {
    "Cell Phone (hand-held)": "Cell Phone (Hand-Held)",
    "Cell Phone (hand-Held)": "Cell Phone (Hand-Held)",
    "Cell Phone (hands-free)": "Cell Phone (Hands-Free)",
    "Drugs (illegal)": "Drugs (Illegal)",
    "Illnes": "Illness",
}

BOROUGH_RULE = "no_borough"


def _has_valid_date_and_time() -> Column:
    return parse_date("crash_date").isNotNull() & is_clock_time("crash_time")


@reusable
def _build_validation_rules(
    box: BoundingBox, junk_factors: tuple[str, ...]
) -> Mapping[str, Column]:
    """Return the ordered validation conditions for raw reports, keyed by rejection reason."""
    return {
        "no_location": any_present(["location_text"]),
        "outside_box": within_box(box),
        "missing_factor": all_present(FACTOR_COLUMNS),
        "both_unspecified": not_all_equal(FACTOR_COLUMNS, UNSPECIFIED),
        "junk_factor": none_in(FACTOR_COLUMNS, junk_factors),
        "bad_date_or_time": _has_valid_date_and_time(),
    }


@dataclass(frozen=True, eq=False)
class CleaningRules:
    """City-specific settings: the bounding box, invalid factor codes and spelling corrections passed to ``recode``."""

    box: BoundingBox = CITY_BBOX
    junk_factors: Sequence[str] = INVALID_FACTOR_CODES
    spellings: Mapping[str, str] | DataFrame = field(
        default_factory=FACTOR_SPELLINGS.copy
    )

    def conditions(self) -> Mapping[str, Column]:
        """Return the validation conditions keyed by rejection reason. They apply before spelling correction."""
        return _build_validation_rules(BoundingBox(*self.box), tuple(self.junk_factors))

    def accepts(self) -> Column:
        """Return a non-null boolean column that is true when a raw report passes all conditions."""
        return all_of(self.conditions().values()).eqNullSafe(True)

    def fingerprint(self) -> str:
        """Return a string fingerprint for detecting changes to the rules."""
        if isinstance(self.spellings, DataFrame):
            spellings_fingerprint = self.spellings.agg(
                bit_xor(xxhash64("variant", "preferred"))
            ).first()[0]
        else:
            spellings_fingerprint = sorted(self.spellings.items())
        return repr((tuple(self.box), sorted(self.junk_factors), spellings_fingerprint))


DEFAULT_RULES = CleaningRules()


def label_crashes(crashes: DataFrame) -> DataFrame:
    """Parse the date and time, cast the casualty counts and add the severity label. No rows are dropped."""
    return truncate_to_int(crashes, [INJURED, KILLED]).withColumns(
        {
            "crash_date": parse_date("crash_date"),
            "crash_time": parse_time("crash_time"),
            SEVERITY_COLUMN: severity(KILLED, INJURED),
        }
    )


def unreadable_crashes(crashes: DataFrame) -> DataFrame:
    """Return raw reports with an unparseable date or time, adding a ``reason`` to support manual correction."""
    reason = when(parse_date("crash_date").isNull(), "bad_date").otherwise("bad_time")
    return crashes.filter(~_has_valid_date_and_time().eqNullSafe(True)).withColumn(
        "reason", reason
    )


def index_boroughs(boroughs: DataFrame) -> ShapeIndex:
    """Reproject borough outlines to degrees and build a spatial index keyed by ``borough``."""
    return index_shapes(
        reproject_to_degrees(boroughs).withColumnsRenamed({"boro_name": "borough"}),
        "borough",
    )


def location_data(
    crashes: DataFrame, borough_index: ShapeIndex, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid reports, normalized and labelled, with one row per report and containing borough."""
    valid_df = crashes.filter(all_of(rules.conditions().values()))
    cleaned_df = recode(
        label_crashes(borough_index.locate(valid_df)), rules.spellings, FACTOR_COLUMNS
    )
    return cleaned_df.select(*LOCATION_DATA_SCHEMA.names)


def build_cleaning_funnel(
    crashes: DataFrame, borough_index: ShapeIndex, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count input, dropped and output rows per cleaning rule, attributing each drop to the first rule that fails."""
    conditions = rules.conditions()
    failure_indices = [
        when(~condition.eqNullSafe(True), i)
        for i, condition in enumerate(conditions.values())
    ]
    checked_df = crashes.select(
        coalesce(*failure_indices, lit(len(conditions))).alias("rules_passed")
    )
    # Append reports inside a borough again with a null rules_passed, so a single aggregation yields all counts.
    located_df = borough_index.inside(
        crashes.filter(all_of(conditions.values()))
    ).select(lit(None).alias("rules_passed"))
    pass_counts = [
        count_if(col("rules_passed") >= i) for i in range(len(conditions) + 1)
    ]
    totals_df = checked_df.union(located_df).agg(
        array(*pass_counts, count_if(isnull("rules_passed"))).alias("left")
    )
    step, remaining = col("step"), col("left")
    return totals_df.select(
        "left", posexplode(lit([*conditions, BOROUGH_RULE])).alias("step", "rule")
    ).select(
        (step + 1).alias("step_no"),
        "rule",
        remaining[step].alias("rows_in"),
        (remaining[step] - remaining[step + 1]).alias("rows_dropped"),
        remaining[step + 1].alias("rows_out"),
    )
