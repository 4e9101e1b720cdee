"""Free-text recoding by ordered pattern rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Gender rules, tried in order on the lower-cased text, unanchored unless the
# pattern says so; a dot is any character, line breaks included. 'female' matches both lists, so order matters.
FEMALE_PATTERN = r"(?s)^f\z|f.m|w.m"
MALE_PATTERN = r"(?s)m\z|ma|m.l"
GENDER_RULES = (("Female", FEMALE_PATTERN), ("Male", MALE_PATTERN))
GENDER_DEFAULT = "Unknown"


def recode(value: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First label whose pattern occurs in the lower-cased text; ``default``
    when none does or the text is null."""
    text = F.lower(value)
    out = None
    for label, pattern in rules:
        cond = text.rlike(pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_gender(value: Column) -> Column:
    """Female, Male or Unknown from a free-text gender answer."""
    return recode(value, GENDER_RULES, GENDER_DEFAULT)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_recode_function(spark: SparkSession, name: str,
                             rules: Sequence[tuple[str, str]] = GENDER_RULES,
                             default: str = GENDER_DEFAULT) -> str:
    """Register the rules as a temporary SQL function ``name(text)``.

    The function is written in SQL, so it is listed by the function catalog,
    callable from SQL text and expressions, and inlined into the plan: no
    Python worker is involved.
    """
    branches = " ".join(
        f"WHEN lower(x) RLIKE {_sql_literal(p)} THEN {_sql_literal(label)}" for label, p in rules)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS STRING "
              f"RETURN CASE {branches} ELSE {_sql_literal(default)} END")
    return name
