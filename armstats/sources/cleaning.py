"""Cleaning of the raw observation feed.

A row survives when its arm text is an integer numeral and its metric text is
a decimal number (or an infinity).  Everything else is rejected with the first
reason that applies.  All checks are column expressions, so cleaning is a
single narrow map stage that fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.sources.tables import RAW_COLUMNS

# Text that the original CSV tooling reads as a missing value (matched exactly,
# after surrounding white space is removed).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# No missing-value token fits one of the two patterns, so fitting text is never missing.
# An arm label: optional sign and decimal digits.
ARM_PATTERN = r"^[+-]?[0-9]+$"
# A metric: optional sign, then a decimal with optional exponent, or inf/infinity.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"

# White space removed from both ends: blank, tab, line feed, vertical tab, form feed, return.
WS_CHARS = " \t\n\x0b\f\r"

CLEAN_COLUMNS = [
    "experiment_id", "market_id", "market_size", "location_id", "age_of_store",
    "arm", "week", "x", "loaded_at", "source_file", "line_no",
]
CLEAN_SCHEMA = (
    "experiment_id bigint, market_id bigint, market_size string, location_id bigint, age_of_store bigint, "
    "arm bigint, week bigint, x double, loaded_at timestamp, source_file string, line_no bigint"
)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only blanks, unlike ``trim``)."""
    return F.btrim(c, F.lit(WS_CHARS))


def _is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(MISSING_TOKENS)


def parse_arm(raw: Column) -> Column:
    """Integer arm from its text, or null when the text is not an integer numeral."""
    t = strip_ws(raw)
    return F.when(t.rlike(ARM_PATTERN), t.try_cast("bigint"))


def parse_label(raw: Column) -> Column:
    """Arm as a text label, or null when the text is missing; case and inner spaces count."""
    t = strip_ws(raw)
    return F.when(~t.isin(MISSING_TOKENS), t)


def parse_metric(raw: Column) -> Column:
    """Double metric from its text, or null when the text is not a number by the rule."""
    t = strip_ws(raw)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def reject_reason(raw_arm: Column, raw_metric: Column) -> Column:
    """First reason a raw row fails cleaning, or null when it survives."""
    arm_text = strip_ws(raw_arm)
    metric_text = strip_ws(raw_metric)
    return (
        F.when(_is_missing(arm_text), F.lit("missing_arm"))
        .when(parse_arm(raw_arm).isNull(), F.lit("bad_arm"))
        .when(_is_missing(metric_text), F.lit("missing_metric"))
        .when(parse_metric(raw_metric).isNull(), F.lit("bad_metric"))
    )


def with_parsed(raw: DataFrame, arm_col: str = "promotion", metric_col: str = "sales_in_thousands") -> DataFrame:
    return raw.withColumn("arm", parse_arm(F.col(arm_col))).withColumn("x", parse_metric(F.col(metric_col)))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Surviving rows of the raw feed, with ``arm`` (bigint) and ``x`` (double).

    Repeated rows stay repeated; nulls in other columns keep the row.
    """
    return (
        with_parsed(raw)
        .filter(F.col("arm").isNotNull() & F.col("x").isNotNull())
        .select(*CLEAN_COLUMNS)
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason that applies."""
    return (
        raw.withColumn("reason", reject_reason(F.col("promotion"), F.col("sales_in_thousands")))
        .filter(F.col("reason").isNotNull())
        .select(*RAW_COLUMNS, "reason")
    )


def observations(raw: DataFrame) -> DataFrame:
    """Alias of :func:`clean_rows` for readability in analysis code."""
    return clean_rows(raw)
