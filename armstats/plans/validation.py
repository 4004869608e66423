"""How far an experiment's winner can be trusted before its promotion is rolled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.operators.combine import merge_moments
from armstats.operators.moments import arm_moments, constant, exact_mean
from armstats.operators.panel import panel_anova
from armstats.operators.ranking import leaderboard, lift_pct, winner_lift
from armstats.operators.resampling import resample
from armstats.plans.experiments import EXP, observations
from armstats.sources import tables
from armstats.sources.sinks import fresh_path, write_parquet


def planned_observations(spark: SparkSession, base: str) -> DataFrame:
    """Clean observations of the arms that their experiment plans."""
    planned = tables.promotions(spark, base).select("experiment_id", F.col("promotion").alias("arm")).distinct()
    return observations(spark, base).join(planned, ["experiment_id", "arm"], "left_semi")


def lift_interval_job(spark: SparkSession, base: str) -> DataFrame:
    """The winner's lift over the runner-up with a 95% interval, per experiment.

    The interval and the share of resamples in which the winner stays ahead come
    from drawing whole stores again, since a store's weeks are not independent.
    Both need at least two stores in either arm and finite sales.
    """
    seen = planned_observations(spark, base).filter(F.col("location_id").isNotNull())
    return lift_intervals(seen)


def lift_intervals(observations: DataFrame, draws: int = 4000) -> DataFrame:
    """experiment_id, winner, runner_up, lift_pct, lower, upper, ahead_share from (experiment_id, arm, location_id, x)."""
    spark = observations.sparkSession
    stores = write_parquet(observations.groupBy(*EXP, "arm", "location_id").agg(
        F.sum("x").alias("total"), F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
    ), fresh_path(spark, "stores"))
    same = (F.min("low") == F.max("high")) & constant("low")
    arms = stores.groupBy(*EXP, "arm").agg(
        F.when(same, F.min("low")).otherwise(F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("stores"), F.max(F.greatest(F.abs("low"), F.abs("high"))).alias("size"))
    arms = arms.withColumn("mean", F.when(~F.isnan("mean"), F.col("mean")))
    best = write_parquet(winner_lift(leaderboard(arms, EXP), EXP).filter(F.col("runner_up").isNotNull()), fresh_path(spark, "best"))
    usable = F.min((F.col("stores") >= 2) & (F.col("size") < float("inf")))
    pairs = best.filter(F.col("lift_pct").isNotNull()).select(*EXP, F.explode(F.array("winner", "runner_up")).alias("arm"))
    able = arms.join(pairs, [*EXP, "arm"], "left_semi").groupBy(*EXP).agg(usable.alias("usable")).filter("usable").select(*EXP)
    drawn = resample(stores.join(pairs.join(able, EXP), [*EXP, "arm"], "left_semi"), [*EXP, "arm"], "location_id", draws)
    named = drawn.join(best.select(*EXP, "winner"), EXP)

    def mean(is_winner: bool) -> F.Column:
        return F.max(F.when((F.col("arm") == F.col("winner")) == is_winner, F.col("total") / F.col("n")))

    lifts = named.groupBy(*EXP, "draw").agg(mean(True).alias("own"), mean(False).alias("other")).filter("other != 0")
    shown = lifts.withColumn("lift", lift_pct(F.col("own"), F.col("other"))).groupBy(*EXP).agg(
        F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("_ends"),  # of one value for each draw
        F.avg((F.col("own") > F.col("other")).cast("double")).alias("ahead_share"))
    return best.join(shown, EXP, "left").select(
        *EXP, "winner", "runner_up", "lift_pct", F.get("_ends", F.lit(0)).alias("lower"),
        F.get("_ends", F.lit(1)).alias("upper"), "ahead_share")


def rollout_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Where each experiment's winner is ahead, and which single markets or weeks decide that it wins."""
    return rollout_validation(planned_observations(spark, base))


def rollout_validation(observations: DataFrame) -> DataFrame:
    """experiment_id, winner, runner_up, then n_markets, n_markets_ahead, decisive_markets and the same of weeks.

    A market is decisive if another arm, or none, would win without its
    observations.  The observations are read once: the winner without a part is
    found from the moments of all other parts.  Weeks that are null belong to no
    week, but always count.
    """
    cells = write_parquet(arm_moments(observations, [*EXP, "market_id", "week"]), fresh_path(observations.sparkSession, "cells"))
    best = _winners(merge_moments(cells, EXP), EXP).filter(F.col("runner_up").isNotNull()).select(*EXP, "winner", "runner_up")
    for part, name in (("market_id", "markets"), ("week", "weeks")):
        parts = merge_moments(cells, [*EXP, part])
        present = parts.filter(F.col(part).isNotNull())
        others = present.select(*EXP, F.col(part).alias("_left_out")).distinct().join(parts, EXP).filter(
            ~F.col(part).eqNullSafe(F.col("_left_out")))
        without = _winners(merge_moments(others, [*EXP, "_left_out"]), [*EXP, "_left_out"]).select(
            *EXP, F.col("_left_out").alias(part), F.col("winner").alias("_new"))

        def mean(arm: str) -> F.Column:
            return F.max(F.when((F.col("arm") == F.col(arm)) & ~F.isnan("mean"), F.col("mean")))

        judged = present.join(best.select(*EXP, "winner", "runner_up"), EXP).groupBy(*EXP, part).agg(
            F.first("winner").alias("winner"), mean("winner").alias("_own"), mean("runner_up").alias("_other"),
        ).join(without, [*EXP, part], "left")
        decisive = F.when(~F.col("winner").eqNullSafe(F.col("_new")), F.col(part))
        found = judged.groupBy(*EXP).agg(
            F.count(F.col("_own") + F.col("_other")).alias(f"n_{name}"),
            F.count_if(F.col("_own") > F.col("_other")).alias(f"n_{name}_ahead"),
            F.array_sort(F.collect_list(decisive)).alias(f"decisive_{name}"))
        best = best.join(found, EXP, "left")
    empty = {c: F.coalesce(c, F.array().cast("array<bigint>")) for c in ("decisive_markets", "decisive_weeks")}
    return best.withColumns(empty).na.fill(0, ["n_markets", "n_markets_ahead", "n_weeks", "n_weeks_ahead"])


def _winners(moments: DataFrame, keys: list[str]) -> DataFrame:
    shown = moments.withColumn("mean", F.when(~F.isnan("mean"), F.col("mean")))
    return winner_lift(leaderboard(shown, keys), keys)


def store_week_panel_anova_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether arms differ in store-level mean sales within markets, per experiment."""
    seen = observations(spark, base).filter(F.col("location_id").isNotNull())
    units = seen.groupBy(*EXP, "market_id", "location_id", "arm").agg(exact_mean("x").alias("x"))
    return panel_anova(units, EXP, "market_id").withColumnRenamed("n_blocks", "n_markets")
