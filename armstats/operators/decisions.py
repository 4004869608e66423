"""Turning test results into a verdict, an evidence grade and text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armstats.functions.formatting import MISSING, fixed, label, scientific

# Significance level of the omnibus test that gates scaling and post-hoc tests.
GATE_LEVEL = 0.05

ACTION_TEXT = {
    "scale": "Scale the winning promotion.",
    "test_more": "Run more controlled tests before scaling any promotion.",
    "add_arms": "Add at least one more promotion to compare against.",
    "no_data": "Nothing to recommend.",
}


def action(n_rows: Column, n_arms: Column, p_value: Column) -> Column:
    """no_data, add_arms, scale or test_more, the first that applies."""
    return (
        F.when(F.coalesce(n_rows, F.lit(0)) == 0, F.lit("no_data"))
        .when(n_arms == 1, F.lit("add_arms"))
        .when(p_value < GATE_LEVEL, F.lit("scale"))
        .otherwise(F.lit("test_more"))
    )


def significant(p_value: Column) -> Column:
    return F.coalesce(p_value < GATE_LEVEL, F.lit(False))


def tier(p_value: Column) -> Column:
    """Evidence strength of the omnibus p-value."""
    return (
        F.when(p_value < 0.001, F.lit("very_strong"))
        .when(p_value < 0.01, F.lit("strong"))
        .when(p_value < 0.05, F.lit("moderate"))
        .otherwise(F.lit("none"))
    )


def _action_text(a: Column) -> Column:
    out = F.lit(None).cast("string")
    expr = None
    for key, text in ACTION_TEXT.items():
        expr = (F.when(a == key, F.lit(text)) if expr is None else expr.when(a == key, F.lit(text)))
    return expr.otherwise(out)


def report_text(title: Column, n_rows: Column, f: Column, p_value: Column, winner: Column,
                winner_mean: Column, runner_up: Column, runner_up_mean: Column,
                lift: Column, act: Column) -> Column:
    """A short plain-text executive report with the facts of one analysis."""
    header = F.concat(F.lit("EXECUTIVE REPORT: "), title)
    no_data = F.concat_ws("\n", header, F.lit("No data remain after cleaning and filtering."), F.lit(""))
    lead = F.concat(
        F.lit("Winner: promotion "), label(winner), F.lit(" has the highest mean sales ("),
        fixed(winner_mean, 2), F.lit(")."),
    )
    second = (
        F.when(runner_up.isNull(), F.lit("Runner-up: none; there is no second promotion to compare."))
        .when(lift.isNull(), F.concat(
            F.lit("Runner-up: promotion "), label(runner_up), F.lit(" (mean "), fixed(runner_up_mean, 2),
            F.lit("); lift over the runner-up is undefined.")))
        .otherwise(F.concat(
            F.lit("Runner-up: promotion "), label(runner_up), F.lit(" (mean "), fixed(runner_up_mean, 2),
            F.lit("); the winner leads it by "), fixed(lift, 2), F.lit("%.")))
    )
    test = F.when(
        p_value.isNull(), F.lit("ANOVA: could not be computed for this selection.")
    ).otherwise(F.concat(F.lit("ANOVA: F = "), fixed(f, 4), F.lit(", p = "), scientific(p_value, 3), F.lit(".")))
    verdict = F.when(
        significant(p_value),
        F.lit("Verdict: the differences between promotions are statistically significant at 0.05."),
    ).otherwise(F.lit("Verdict: the differences between promotions are not statistically significant at 0.05."))
    advice = F.concat(F.lit("Action: "), act, F.lit(" - "), _action_text(act))
    # Every line, the last included, ends with a newline.
    full = F.concat_ws("\n", header, lead, second, test, verdict, advice, F.lit(""))
    return F.when(F.coalesce(n_rows, F.lit(0)) == 0, no_data).otherwise(full)


def top_lines(top: int, arm: str = "arm") -> Column:
    """Aggregate over ranked arms (rank, ``arm``, shown_mean, n): a line for each of
    the ``top`` best, in rank order."""
    line = F.concat(
        F.col("rank").cast("string"), F.lit(". promotion "), label(F.col(arm)),
        F.lit(": mean "), fixed(F.col("shown_mean"), 2), F.lit(", n "), F.col("n").cast("string"),
    )
    listed = F.collect_list(F.when(F.col("rank") <= top, F.struct(F.col("rank").alias("r"), line.alias("t"))))
    return F.transform(F.array_sort(listed), lambda one: one["t"])


def digest_text(lines: Column, f: Column, p_value: Column, lift: Column, evidence: Column) -> Column:
    """The top arms in rank order, then F, p, lift and tier."""
    tail = F.concat(
        F.lit("F = "), fixed(f, 4), F.lit("; p = "), scientific(p_value, 3),
        F.lit("; lift = "), F.when(lift.isNull(), F.lit(MISSING)).otherwise(F.concat(fixed(lift, 2), F.lit("%"))),
        F.lit("; evidence = "), evidence,
    )
    return F.concat_ws(" | ", F.concat(F.lit("Top arms: "), F.array_join(lines, "; ")), tail)
