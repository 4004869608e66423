"""All tables of the campaign dashboard, for any number of uploaded files at once.

Uploaded files name their arms by text labels.  After the choice of arms, every
section of the dashboard is computed for all files together, and the results are
stacked into one long table with a row for each number shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.operators.anova import anova_from_moments
from armstats.operators.assumptions import levene, shapiro_wilk
from armstats.operators.decisions import GATE_LEVEL
from armstats.operators.moments import arm_moments
from armstats.operators.posthoc import tukey_pairs
from armstats.operators.quantiles import box_summary, describe
from armstats.operators.ranks import value_ranks
from armstats.operators.summary import analysis_summary, ranked_moments, report_column
from armstats.sources.cleaning import parse_label, parse_metric
from armstats.sources.csv_files import read_text_csv
from armstats.sources.sinks import fresh_path, write_parquet


def labelled_observations(spark: SparkSession, path: str, keys: Sequence[str], arm_col: str = "Promotion",
                          metric_col: str = "SalesInThousands",
                          selected: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """(``keys``, arm, x) of the usable rows of all files under ``path``.

    ``keys`` tell the files apart: they are the names of the folders that hold
    them, as in ``experiment_id=7/sales.csv``.  The files need a header; it is
    an error if ``arm_col`` or ``metric_col`` is not in it.  Any text but a
    missing-value token is an arm.  ``selected`` lists the arms to keep, for all
    files alike or as a table (``keys``, arm); None keeps all arms.
    """
    header = [c for c in spark.read.option("header", True).csv(path).columns if c not in keys]
    missing = [c for c in (arm_col, metric_col) if c not in header]
    if missing:
        raise ValueError(f"column(s) {missing} not in the file header {header}")
    rows = read_text_csv(spark, path, header).select(
        *keys, parse_label(F.col(arm_col)).alias("arm"), parse_metric(F.col(metric_col)).alias("x"))
    rows = rows.filter(F.col("arm").isNotNull() & F.col("x").isNotNull())
    if isinstance(selected, DataFrame):
        return rows.join(selected, [*keys, "arm"], "left_semi")
    return rows if selected is None else rows.filter(F.col("arm").isin(list(selected)))


class Dashboard:
    """The dashboard of each group of observations (``keys``, arm, x).

    The observations are written once, since the sections read them several
    times; what needs only counts, means and variances shares one small table,
    and what needs an order shares one ranking of the values of each arm.
    """

    def __init__(self, observations: DataFrame, keys: Sequence[str]):
        spark, self.keys = observations.sparkSession, list(keys)
        self.observations = write_parquet(observations.select(*keys, "arm", "x"), fresh_path(spark, "selection"))
        self.moments = write_parquet(arm_moments(self.observations, self.keys), fresh_path(spark, "moments"))
        self.summary = analysis_summary(self.moments, self.keys)

    def _section(self, rows: DataFrame, name: str, measures: Sequence[str], arm: str | None = None,
                 other_arm: str | None = None, p_value: str | None = None, interval: bool = False) -> DataFrame:
        """``measures`` of ``rows`` as one row each."""
        def column(source: str | None, kind: str) -> Column:
            return (F.col(source) if source else F.lit(None)).cast(kind)

        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return rows.select(
            *self.keys, F.lit(name).alias("section"), column(arm, "string").alias("arm"),
            column(other_arm, "string").alias("other_arm"), F.inline(values), column(p_value, "double").alias("p_value"),
            *[column(side if interval else None, "double").alias(side) for side in ("lower", "upper")])

    def tables(self) -> DataFrame:
        """``keys``, section, arm, other_arm, measure, value, p_value, lower, upper.

        Sections: headline_metrics, describe_metric, arm_kpi, box_summary,
        shapiro_wilk, levene, anova, gated_posthoc (pairs, only where the ANOVA is
        significant) and winner_lift (winner and runner-up).
        """
        keys, observations = self.keys, self.observations
        ranked = value_ranks(observations, [*keys, "arm"], "x")
        ranked = write_parquet(ranked, fresh_path(observations.sparkSession, "ranks"))
        over_all_arms = value_ranks(ranked, keys, "x", count="_cnt")
        quartiles = ["q1", "median", "q3"]
        parts = [
            self._section(self.summary, "headline_metrics", ["n_rows", "n_arms"]),
            self._section(describe(observations, keys, "x", ranked=over_all_arms), "describe_metric",
                          ["n", "mean", "std", "min", *quartiles, "max"]),
            self._section(ranked_moments(self.moments, keys).drop("mean").withColumnRenamed("shown_mean", "mean"),
                          "arm_kpi", ["mean", "n"], "arm"),
            self._section(box_summary(observations, [*keys, "arm"], "x", ranked=ranked), "box_summary",
                          [*quartiles, "whisker_low", "whisker_high", "n_outliers"], "arm"),
            self._section(shapiro_wilk(observations, keys, ranked=ranked), "shapiro_wilk", ["w"], "arm", p_value="p_value"),
            self._section(levene(observations, keys, ranked=ranked), "levene", ["w"], p_value="p_value"),
            self._section(anova_from_moments(self.moments, keys), "anova", ["f"], p_value="p_value"),
            self._section(tukey_pairs(self.moments, keys, gate=GATE_LEVEL), "gated_posthoc", ["meandiff"],
                          "arm1", "arm2", "p_adj", interval=True),
            self._section(self.summary, "winner_lift", ["lift_pct"], "winner", "runner_up"),
        ]
        stacked = parts[0]
        for part in parts[1:]:
            stacked = stacked.unionByName(part)
        return stacked

    def reports(self, title: Column) -> DataFrame:
        """(``keys``, report): the executive report of each group, naming arms by their labels."""
        return self.summary.select(*self.keys, report_column(title).alias("report"))
