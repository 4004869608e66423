"""Per-experiment analysis jobs over the raw observation feed.

Every job takes a SparkSession and the folder holding the tables, reads
``campaign_rows`` (and dimension tables where needed), cleans it and returns a
lazy DataFrame.  Observations are the clean rows; repeats count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null
from armstats.operators import decisions
from armstats.operators.anova import anova, anova_from_moments, anova_terms, welch_anova
from armstats.operators.assumptions import levene, shapiro_wilk
from armstats.operators.combine import merge_moments
from armstats.operators.moments import arm_kpi, arm_moments, exact_mean
from armstats.operators.posthoc import critical_values, tukey_pairs
from armstats.operators.power import detectable_lift
from armstats.operators.quantiles import box_outlier_rows, box_summary, describe
from armstats.operators.ranking import best_two, control_lift, leaderboard, top_arms, winner_lift
from armstats.operators.ranks import group_ranks
from armstats.operators.regression import ols_one_factor
from armstats.operators.summary import analysis_summary, ranked_moments, report_column, with_catalog
from armstats.sources import tables
from armstats.sources.cleaning import clean_rows, strip_ws
from armstats.sources.sinks import fresh_path, write_parquet

EXP = ["experiment_id"]
SEGMENTS = ["Small", "Medium", "Large"]


def observations(spark: SparkSession, base: str) -> DataFrame:
    """Clean observations of the raw feed."""
    return clean_rows(tables.campaign_rows(spark, base))


def stored_observations(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``columns`` of the clean observations, cleaned and written once for a job that reads them several times."""
    return write_parquet(observations(spark, base).select(*columns), fresh_path(spark, "observations"))


def canonical_segment(raw: F.Column) -> F.Column:
    """Small, Medium or Large from free-typed market size text, else null."""
    t = F.lower(strip_ws(raw))
    out = None
    for name in SEGMENTS:
        out = F.when(t == name.lower(), F.lit(name)) if out is None else out.when(t == name.lower(), F.lit(name))
    return out


# -- sizes, KPIs and rankings ------------------------------------------------

def arm_kpi_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per experiment and arm (the bar chart heights)."""
    return arm_kpi(observations(spark, base), EXP)


def distinct_arms_job(spark: SparkSession, base: str) -> DataFrame:
    """Arm labels present in each experiment, numbered in ascending order."""
    arms = observations(spark, base).select(*EXP, "arm").distinct()
    w = Window.partitionBy(*EXP).orderBy("arm")
    return arms.select(*EXP, "arm", F.row_number().over(w).alias("arm_order"))


def headline_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows, arms and ANOVA p-value per experiment, as the overview shows."""
    res = anova(observations(spark, base), EXP)
    return res.select(*EXP, "n_rows", F.col("k").cast("bigint").alias("n_arms"), "p_value")


def describe_metric_job(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per experiment."""
    return describe(stored_observations(spark, base, *EXP, "x"), EXP, "x")


def leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    """Arms of each experiment ranked by mean sales, best first."""
    return leaderboard(arm_kpi(observations(spark, base), EXP), EXP)


def top_arms_job(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The ``top`` best arms of each experiment."""
    return top_arms(leaderboard(arm_kpi(observations(spark, base), EXP), EXP), top)


def winner_lift_job(spark: SparkSession, base: str) -> DataFrame:
    """Best arm, runner-up and the winner's lift over the runner-up."""
    return winner_lift(leaderboard(arm_kpi(observations(spark, base), EXP), EXP), EXP)


def weekly_arm_kpi_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per experiment, week and arm (null weeks form their own group)."""
    return arm_kpi(observations(spark, base), [*EXP, "week"])


def market_arm_kpi_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per experiment, market and arm."""
    return arm_kpi(observations(spark, base), [*EXP, "market_id"])


def segment_arm_kpi_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count per experiment, canonical market-size segment and arm."""
    obs = observations(spark, base).withColumn("segment", canonical_segment(F.col("market_size")))
    return arm_kpi(obs.filter(F.col("segment").isNotNull()), [*EXP, "segment"])


def weekly_winner_job(spark: SparkSession, base: str) -> DataFrame:
    """Best arm per experiment and week, with its lift over that week's runner-up."""
    keys = [*EXP, "week"]
    obs = observations(spark, base).filter(F.col("week").isNotNull())
    return winner_lift(leaderboard(arm_kpi(obs, keys), keys), keys)


def lift_vs_control_job(spark: SparkSession, base: str) -> DataFrame:
    """Each arm's lift in mean sales over its experiment's control arm."""
    kpi = arm_kpi(observations(spark, base), EXP)
    promos = tables.promotions(spark, base).select("experiment_id", "promotion", "is_control").distinct()
    return control_lift(kpi, promos, EXP)


def arm_kpi_labeled_job(spark: SparkSession, base: str) -> DataFrame:
    """Every planned promotion with its label, control flag and observed mean and count."""
    kpi = arm_kpi(observations(spark, base), EXP).withColumnRenamed("arm", "promotion")
    promos = tables.promotions(spark, base).select("experiment_id", "promotion", "label", "is_control").distinct()
    return promos.join(kpi, ["experiment_id", "promotion"], "left").select(
        "experiment_id", "promotion", "label", "is_control", "mean",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


# -- tests -------------------------------------------------------------------

def anova_job(spark: SparkSession, base: str) -> DataFrame:
    """One-way ANOVA of sales across arms per experiment."""
    return anova(observations(spark, base), EXP).select(*EXP, "f", "df1", "df2", "p_value")


def segment_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA within each market-size segment of each experiment."""
    keys = [*EXP, "segment"]
    obs = observations(spark, base).withColumn("segment", canonical_segment(F.col("market_size")))
    res = anova(obs.filter(F.col("segment").isNotNull()), keys)
    return res.select(*keys, "n_rows", "f", "df1", "df2", "p_value")


def market_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA within each market of each experiment."""
    keys = [*EXP, "market_id"]
    res = anova(observations(spark, base), keys)
    return res.select(*keys, "n_rows", F.col("k").cast("bigint").alias("n_arms"), "f", "df1", "df2", "p_value")


def location_level_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA on store-level mean sales, so a store's weekly rows count once."""
    obs = observations(spark, base).filter(F.col("location_id").isNotNull())
    units = obs.groupBy(*EXP, "location_id", "arm").agg(exact_mean("x").alias("unit_mean"))
    res = anova(units, EXP, "arm", "unit_mean")
    return res.select(*EXP, F.col("n_rows").alias("n_units"), "f", "df1", "df2", "p_value")


def cumulative_weekly_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """ANOVA over weeks 1..t for every t up to the experiment's last observed week.

    Observations are aggregated once per (experiment, week, arm); each
    cumulative question merges those small moments instead of rereading rows.
    """
    obs = observations(spark, base).filter(F.col("week").isNotNull())
    weekly = write_parquet(arm_moments(obs, [*EXP, "week"]), fresh_path(spark, "weekly"))
    grid = weekly.groupBy(*EXP).agg(F.max("week").alias("_last")).filter("_last >= 1").select(
        *EXP, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_last"))).alias("through_week")
    )
    cum_parts = grid.join(weekly, EXP).filter(F.col("week") <= F.col("through_week")).drop("week")
    cum = merge_moments(cum_parts, [*EXP, "through_week"])
    res = anova_from_moments(cum, [*EXP, "through_week"])
    return grid.join(res, [*EXP, "through_week"], "left").select(
        *EXP, "through_week",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("n_arms"),
        "f", "p_value",
    )


def shapiro_wilk_job(spark: SparkSession, base: str) -> DataFrame:
    """Shapiro-Wilk normality test per experiment and arm."""
    return shapiro_wilk(observations(spark, base), EXP)


def levene_job(spark: SparkSession, base: str) -> DataFrame:
    """Brown-Forsythe test of equal variances per experiment."""
    return levene(stored_observations(spark, base, *EXP, "arm", "x"), EXP).drop("k")


def welch_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """Welch's unequal-variance test per experiment, to read beside the pooled
    ANOVA when the equal-variance check fails."""
    return welch_anova(observations(spark, base), EXP).select(*EXP, "k", "f", "df1", "df2", "p_value")


def arm_power_job(spark: SparkSession, base: str, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Smallest winner-over-runner-up difference the current arm sizes detect
    at ``alpha`` with ``power``, and how much larger the arms must grow."""
    return detectable_lift(arm_moments(observations(spark, base), EXP), EXP, alpha=alpha, power=power)


def assumption_checks_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether normality and equal variance hold per experiment (reported only)."""
    obs = stored_observations(spark, base, *EXP, "arm", "x")
    sw = shapiro_wilk(obs, EXP).groupBy(*EXP).agg(
        F.count(F.lit(1)).alias("n_arms"),
        F.sum(F.when(F.col("is_normal") == F.lit(False), 1).otherwise(0)).cast("bigint").alias("n_not_normal"),
        F.sum(F.when(F.col("is_normal").isNull(), 1).otherwise(0)).cast("bigint").alias("n_untested"),
    )
    all_normal = F.when(F.col("n_not_normal") > 0, F.lit(False)).when(F.col("n_untested") == 0, F.lit(True))
    lev = levene(obs, EXP).select(*EXP, "equal_variance")
    return sw.join(lev, EXP, "left").select(
        *EXP, F.col("n_arms").cast("bigint").alias("n_arms"), "n_not_normal", "n_untested",
        all_normal.alias("all_normal"), "equal_variance",
    )


def tukey_hsd_job(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Tukey HSD comparison of every pair of arms per experiment."""
    return tukey_pairs(arm_moments(observations(spark, base), EXP), EXP, alpha=alpha)


def gated_posthoc_job(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Tukey pairs only for experiments whose ANOVA p-value is below 0.05."""
    return tukey_pairs(arm_moments(observations(spark, base), EXP), EXP, alpha=alpha, gate=decisions.GATE_LEVEL)


def tukey_critical_values_job(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Studentized range critical value for each experiment's arm count and error df."""
    terms = anova_terms(arm_moments(observations(spark, base), EXP), EXP)
    return critical_values(terms, EXP, alpha)


def winner_vs_runner_up_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each winner differs from its runner-up in the Tukey comparison."""
    ranked = ranked_moments(arm_moments(observations(spark, base), EXP), EXP)
    best = F.array("winner", "runner_up")
    chosen = (F.col("arm1") == F.array_min(best)) & (F.col("arm2") == F.array_max(best))
    pairs = tukey_pairs(ranked, EXP, among=(best_two({"": "arm", "_mean": "shown_mean"}), chosen), keep=[
        "winner", "runner_up", "winner_mean", "runner_up_mean"])
    return pairs.select(
        *EXP, "winner", "runner_up",
        nan_to_null(F.col("winner_mean") - F.col("runner_up_mean")).alias("meandiff"),
        "p_adj", F.when(F.col("p_adj").isNotNull(), F.col("reject")).alias("reject"),
    )


def ols_one_factor_job(spark: SparkSession, base: str) -> DataFrame:
    """Treatment-coded fit of sales on the arm per experiment."""
    return ols_one_factor(arm_moments(observations(spark, base), EXP), EXP)


# -- box plots and descriptions -----------------------------------------------

def box_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whisker ends and outlier count per experiment and arm."""
    return box_summary(observations(spark, base), [*EXP, "arm"], "x")


def box_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    """Observations beyond the box-plot fences of their arm."""
    shown = ["experiment_id", "arm", "location_id", "week", "x", "loaded_at", "source_file", "line_no"]
    return box_outlier_rows(stored_observations(spark, base, *shown), [*EXP, "arm"], "x").select(*shown)


def approx_describe_metric_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact moments and extremes with sketched quartiles (rank error under 1%)."""
    return describe(observations(spark, base), EXP, "x", approximate=True)


def approx_box_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Box plot numbers from sketched quartiles, consistent with those quartiles."""
    return box_summary(stored_observations(spark, base, *EXP, "arm", "x"), [*EXP, "arm"], "x", approximate=True)


def approx_distinct_stores_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct stores per experiment and arm from mergeable HLL sketches."""
    obs = observations(spark, base)
    return obs.groupBy(*EXP, "arm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("location_id", 14)), F.lit(0)).cast("bigint").alias("n_stores_approx"),
    )


# -- decisions and reports ----------------------------------------------------

def _summary(spark: SparkSession, base: str) -> DataFrame:
    return analysis_summary(arm_moments(observations(spark, base), EXP), EXP)


def experiment_results(spark: SparkSession, base: str) -> DataFrame:
    """The decision record of every planned experiment (no_data when it has no rows)."""
    catalog = tables.experiments(spark, base)
    out = with_catalog(catalog, _summary(spark, base), EXP)
    return out.select(*EXP, "n_rows", "n_arms", "f", "p_value", "winner", "runner_up", "lift_pct", "tier", "action")


def recommendation_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and action for every planned experiment from its ANOVA."""
    catalog = tables.experiments(spark, base)
    out = with_catalog(catalog, _summary(spark, base), EXP)
    return out.select(*EXP, "p_value", decisions.significant(F.col("p_value")).alias("significant"), "action")


def evidence_tier_job(spark: SparkSession, base: str) -> DataFrame:
    """Strength of each experiment's ANOVA evidence in four tiers."""
    res = anova(observations(spark, base), EXP)
    return res.select(*EXP, "p_value", decisions.tier(F.col("p_value")).alias("tier"))


def executive_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text executive report for every planned experiment."""
    catalog = tables.experiments(spark, base)
    out = with_catalog(catalog, _summary(spark, base), EXP)
    title = F.concat(F.lit("experiment "), F.col("experiment_id").cast("string"))
    return out.select(*EXP, report_column(title).alias("report"))


def results_digest_job(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Compact digest: top arms, F, p, lift and evidence tier per experiment."""
    summary = analysis_summary(arm_moments(observations(spark, base), EXP), EXP, "arm", decisions.top_lines(top).alias("lines"))
    digest = decisions.digest_text(*map(F.col, ("lines", "f", "p_value", "lift_pct", "tier")))
    return summary.select(*EXP, digest.alias("digest"))


def scale_candidates_job(spark: SparkSession, base: str) -> DataFrame:
    """Experiments whose winner should be scaled, largest lift first."""
    res = experiment_results(spark, base).filter(F.col("action") == "scale")
    titles = tables.experiments(spark, base).select("experiment_id", "title")
    labels = tables.promotions(spark, base).select(
        "experiment_id", F.col("promotion").alias("winner"), "label"
    ).distinct()
    out = res.join(titles, "experiment_id", "left").join(labels, ["experiment_id", "winner"], "left")
    ranked = group_ranks(out, [], order=[F.col("lift_pct").desc_nulls_last(), F.col("experiment_id").asc()],
                         split_ties=False)
    return ranked.select(
        F.col("_rank").cast("int").alias("position"), "experiment_id", "title", "winner", "label", "lift_pct", "p_value"
    )


def filter_arms(obs: DataFrame, selected: list[int] | None = None) -> DataFrame:
    """Observations of the selected arms; ``None`` keeps all, an empty list none."""
    if selected is None:
        return obs
    return obs.filter(F.col("arm").isin(sorted(set(int(a) for a in selected))))


def filter_arms_job(spark: SparkSession, base: str, selected: list[int] | None = None) -> DataFrame:
    """Clean observations of the selected arms (all arms by default)."""
    return filter_arms(observations(spark, base), selected)
