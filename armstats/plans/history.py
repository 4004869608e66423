"""Results that depend on time: what was known when, and what stores sold before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armstats.operators.combine import merge_moments
from armstats.operators.moments import arm_moments, constant, exact_mean
from armstats.operators.summary import analysis_summary
from armstats.plans.experiments import EXP, observations
from armstats.plans.outputs import LATEST_KEY
from armstats.sources import tables
from armstats.sources.sinks import fresh_path, write_parquet

WEEK = 7 * 86_400_000_000  # in microseconds
MONDAY = 4 * 86_400_000_000  # the first one since 1970 began, in UTC


def decision_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Each experiment's weekly reports as they would have been made from the rows known at the time."""
    return decision_history(observations(spark, base))


def decision_history(observations: DataFrame) -> DataFrame:
    """experiment_id, report_at, n_rows, n_arms, p_value, winner, lift_pct, action, changed.

    Reports are made on Mondays at midnight UTC, for experiments with rows loaded
    in the week before.  A value of a store and week counts from the first report
    after it was loaded until a later value replaces it.  Values that count for the
    same reports are aggregated once, so no report reads the observations again.
    """
    rows = observations.filter(F.col("location_id").isNotNull() & F.col("week").isNotNull())
    report = (F.floor((F.unix_micros("loaded_at") - MONDAY) / F.lit(WEEK)) + 1) * WEEK + MONDAY
    newest = F.max(F.struct("loaded_at", "source_file", "line_no", "x", "arm"))
    known = rows.groupBy(*LATEST_KEY, report.cast("long").alias("_from")).agg(newest.alias("_row"))
    until = F.lead("_from").over(Window.partitionBy(*LATEST_KEY).orderBy("_from"))
    values = known.select(*EXP, "_from", until.alias("_until"), "_row.arm", "_row.x")
    spans = write_parquet(arm_moments(values, [*EXP, "_from", "_until"]), fresh_path(rows.sparkSession, "spans"))
    reports = spans.select(*EXP, F.col("_from").alias("_at")).distinct()
    counted = reports.join(spans, EXP).filter("_from <= _at and (_until is null or _at < _until)")
    found = analysis_summary(merge_moments(counted, [*EXP, "_at"]), [*EXP, "_at"])
    order = Window.partitionBy(*EXP).orderBy("_at")
    decision = F.struct(F.col("winner"), F.col("action"))
    changed = (F.row_number().over(order) > 1) & ~decision.eqNullSafe(F.lag(decision).over(order))
    return found.select(*EXP, F.timestamp_micros("_at").alias("report_at"), "n_rows", F.col("n_arms").cast("long").alias("n_arms"),
                        "p_value", "winner", "lift_pct", "action", changed.alias("changed"))


def history_adjusted_results_job(spark: SparkSession, base: str) -> DataFrame:
    """Comparison of arms after allowing for what each store sold before the experiment."""
    starts = tables.experiments(spark, base).select(*EXP, "start_date")
    seen = observations(spark, base).filter(F.col("location_id").isNotNull()).join(starts, EXP)
    return history_adjusted_results(seen)


def history_adjusted_results(observations: DataFrame) -> DataFrame:
    """experiment_id, n_units, n_with_prior, slope, f, p_value, winner, runner_up, lift_pct.

    ``observations`` has experiment_id, start_date, location_id, arm, week and x.
    A unit is a store in an arm.  Its prior is the store's mean in other
    experiments' weeks that had ended when this one started; a store without one
    takes the mean prior of the experiment.  The units' means are moved along the
    common slope on the prior within arms, then compared.
    """
    spark = observations.sparkSession
    finite = F.when(F.abs("x") < float("inf"), F.col("x"))
    cells = observations.groupBy(*EXP, "start_date", "location_id", "arm", "week").agg(
        F.sum("x").alias("total"), F.count("x").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.sum(finite).alias("finite_total"), F.count(finite).alias("finite_n"))
    cells = write_parquet(cells, fresh_path(spark, "store-weeks"))
    same = (F.min("low") == F.max("high")) & constant("low")
    units = cells.groupBy(*EXP, "start_date", "location_id", "arm").agg(
        F.when(same, F.min("low")).otherwise(F.sum("total") / F.sum("n")).alias("y"))
    ended = F.date_add("start_date", (7 * F.col("week")).cast("int"))
    earlier = cells.filter(F.col("week").isNotNull() & (F.col("finite_n") > 0)).groupBy(
        F.col("experiment_id").alias("_other"), "location_id", ended.alias("_ended")).agg(
        F.sum("finite_total").alias("_total"), F.sum("finite_n").alias("_n"))
    stores = units.select(*EXP, "start_date", "location_id").distinct()
    priors = stores.join(earlier, "location_id").filter("_other != experiment_id and _ended <= start_date").groupBy(
        *EXP, "location_id").agg((F.sum("_total") / F.sum("_n")).alias("prior"))
    units = write_parquet(units.join(priors, [*EXP, "location_id"], "left"), fresh_path(spark, "units"))

    typical = units.groupBy(*EXP).agg(exact_mean("prior").alias("_typical"), F.count("prior").alias("n_with_prior"))
    filled = units.join(typical, EXP).withColumn("prior", F.coalesce("prior", "_typical"))
    arms = filled.groupBy(*EXP, "arm").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("prior").alias("_sum"), F.first("n_with_prior").alias("n_with_prior"),
        F.when(constant("prior"), 0.0).otherwise(F.var_pop("prior") * F.count("prior")).alias("_xx"),
        (F.covar_pop("prior", "y") * F.count("prior")).alias("_xy"), F.max(F.abs("y")).alias("_size"))
    slope = F.when((F.sum("_xx") > 0) & (F.max("_size") < float("inf")), F.sum("_xy") / F.sum("_xx")).otherwise(0.0)
    lines = write_parquet(arms.groupBy(*EXP).agg(
        F.sum("_n").alias("n_units"), F.first("n_with_prior").alias("n_with_prior"), slope.alias("slope"),
        (F.sum("_sum") / F.sum("_n")).alias("_centre")), fresh_path(spark, "slopes"))
    moved = F.when(F.col("slope") == 0, F.col("y")).otherwise(F.col("y") - F.col("slope") * (F.col("prior") - F.col("_centre")))
    adjusted = filled.drop("n_with_prior").join(lines, EXP).select(*EXP, "arm", moved.alias("x"))
    found = analysis_summary(arm_moments(adjusted, EXP), EXP)
    return lines.join(found, EXP).select(*EXP, "n_units", "n_with_prior", "slope", "f", "p_value", "winner", "runner_up", "lift_pct")
