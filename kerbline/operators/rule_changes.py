"""Impact analysis of cleaning rule changes on the location table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from kerbline.operators.containment import ShapeIndex
from kerbline.operators.crashes import DEFAULT_RULES, CleaningRules, label_crashes
from kerbline.operators.values import recode
from kerbline.schemas import FACTOR_COLUMNS, SEVERITY_COLUMN


def compare_cleaning_rules(
    crashes: DataFrame,
    boroughs: ShapeIndex,
    new_rules: CleaningRules = DEFAULT_RULES,
    old_rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each location row that either rule set accepts, with its ``change``: added, removed, respelled or same.

    Factors are recoded with the new rules, except in removed rows, which use the old ones. Both rule sets are
    applied in a single pass, so each crash is located once and the old and new tables never need to be joined.
    """
    flagged_df = crashes.withColumns(
        {"was_kept": old_rules.accepts(), "is_kept": new_rules.accepts()}
    )
    located_df = label_crashes(
        boroughs.locate(flagged_df.filter(col("was_kept") | col("is_kept")))
    )
    old_factors = {f"old_{factor}": col(factor) for factor in FACTOR_COLUMNS}
    recoded_df = recode(
        recode(
            located_df.withColumns(old_factors), old_rules.spellings, list(old_factors)
        ),
        new_rules.spellings,
        FACTOR_COLUMNS,
    )
    change_type = (
        when(~col("was_kept"), "added")
        .when(~col("is_kept"), "removed")
        .when(array(*FACTOR_COLUMNS) != array(*old_factors), "respelled")
        .otherwise("same")
    )
    factors = (
        when(col("is_kept"), col(name)).otherwise(col(f"old_{name}")).alias(name)
        for name in FACTOR_COLUMNS
    )
    return recoded_df.select(
        "collision_id",
        "borough",
        change_type.alias("change"),
        SEVERITY_COLUMN,
        *factors,
    )
