"""Data-quality jobs over the raw feed and its reference tables.

Joins carry no broadcast hint.  The planner broadcasts a reference table
(``markets`` is a fixed list of markets) when its size is under the broadcast
threshold, and adaptive execution re-checks the measured size at run time,
shuffling both sides and splitting hot keys when a table has grown past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.operators.week_sets import week_bits, week_block
from armstats.plans.experiments import EXP, observations
from armstats.sources import tables
from armstats.sources.cleaning import strip_ws
from armstats.sources.sinks import fresh_path, write_parquet
from armstats.sources.tables import RAW_COLUMNS

# Observations arriving this many days after their week ended count as late.
LATE_AFTER_DAYS = 14
_SECONDS_PER_DAY = 86400.0


def store_enriched_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with market name, canonical size, store name and drive-thru flag."""
    obs = observations(spark, base)
    mk = tables.markets(spark, base).select(
        F.col("market_id").alias("_mid"), "market_name", F.col("market_size").alias("canonical_size")
    )
    st = tables.stores(spark, base).select(F.col("location_id").alias("_lid"), "store_name", "drive_thru")
    out = obs.join(mk, obs.market_id == mk._mid, "left").join(st, obs.location_id == st._lid, "left")
    return out.drop("_mid", "_lid")


def duplicate_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    """Per upload file: rows, distinct rows and extra identical copies.

    Identical rows collapse map-side in the first aggregate, so even a row copied
    many times is counted without shuffling its copies.
    """
    raw = tables.campaign_rows(spark, base)
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = distinct_rows.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return per_file.withColumn("n_extra_copies", F.col("n_rows") - F.col("n_distinct"))


def days_late(loaded_at: F.Column, start_date: F.Column, week: F.Column) -> F.Column:
    """Days between arrival and the end of the experiment week (midnight UTC of
    start_date + 7 * week days), independent of the session time zone."""
    week_end_s = (F.unix_date(start_date) + F.lit(7) * week) * F.lit(86400)
    return (F.unix_micros(loaded_at) / 1e6 - week_end_s) / _SECONDS_PER_DAY


def flag_late(raw: DataFrame, experiments: DataFrame) -> DataFrame:
    """Raw rows with a known experiment and week that arrived more than two weeks late."""
    exps = experiments.select("experiment_id", "start_date")
    rows = raw.filter(F.col("week").isNotNull()).join(exps, "experiment_id")
    return rows.select(
        "experiment_id", "location_id", "week", "loaded_at", "source_file",
        days_late(F.col("loaded_at"), F.col("start_date"), F.col("week")).alias("days_late"),
    ).filter(F.col("days_late") > LATE_AFTER_DAYS)


def late_arrivals_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw observations that arrived more than two weeks after their week ended."""
    return flag_late(tables.campaign_rows(spark, base), tables.experiments(spark, base))


def assignment_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Stores reporting more than one promotion within the same experiment."""
    obs = observations(spark, base).filter(F.col("location_id").isNotNull())
    per_store = obs.groupBy(*EXP, "location_id").agg(
        F.array_sort(F.collect_set("arm")).alias("arms"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    return per_store.filter(F.size("arms") >= 2)


def orphan_references_job(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment, clean observations pointing at unplanned arms, unknown stores or markets."""
    obs = observations(spark, base)
    planned = tables.promotions(spark, base).select(
        "experiment_id", F.col("promotion").alias("arm"), F.lit(True).alias("_planned")
    ).distinct()
    known_stores = tables.stores(spark, base).select(F.col("location_id"), F.lit(True).alias("_store"))
    known_markets = tables.markets(spark, base).select(F.col("market_id"), F.lit(True).alias("_market"))
    flagged = (
        obs.select(*EXP, "arm", "location_id", "market_id")
        .join(planned, ["experiment_id", "arm"], "left")
        .join(known_stores, "location_id", "left")
        .join(known_markets, "market_id", "left")
    )
    def unknown(key: str, flag: str) -> F.Column:
        return F.sum(F.when(F.col(key).isNotNull() & F.col(flag).isNull(), 1).otherwise(0))

    return flagged.groupBy(*EXP).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("_planned").isNull(), 1).otherwise(0)).cast("bigint").alias("n_unplanned_arm"),
        unknown("location_id", "_store").cast("bigint").alias("n_unknown_store"),
        unknown("market_id", "_market").cast("bigint").alias("n_unknown_market"),
    )


def market_size_mismatch_job(spark: SparkSession, base: str) -> DataFrame:
    """Market size typed in the feed against the market reference, per market."""
    raw = tables.campaign_rows(spark, base).select("market_id", "market_size")
    ref = tables.markets(spark, base).select("market_id", F.col("market_size").alias("_ref"))
    rows = raw.join(ref, "market_id")
    typed = F.col("market_size")
    exact = typed == F.col("_ref")
    loose = F.lower(strip_ws(typed)) == F.lower(strip_ws(F.col("_ref")))
    def count_if(c: F.Column) -> F.Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        count_if(typed.isNull()).alias("n_null"),
        count_if(typed.isNotNull() & exact).alias("n_exact"),
        count_if(typed.isNotNull() & ~exact & loose).alias("n_format_only"),
        count_if(typed.isNotNull() & ~exact & ~loose).alias("n_conflict"),
    )


def experiment_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Planned store-weeks against store-weeks that reported a clean value."""
    obs = observations(spark, base).select(*EXP, "location_id", "week").distinct()
    obs = write_parquet(obs, fresh_path(spark, "store-weeks"))
    plan = tables.experiments(spark, base).select("experiment_id", "n_weeks")
    stores = obs.filter(F.col("location_id").isNotNull()).select(*EXP, "location_id").distinct()
    n_stores = stores.groupBy(*EXP).agg(F.count(F.lit(1)).cast("bigint").alias("n_stores"))
    weeks = (
        obs.join(plan, EXP)
        .filter(F.col("location_id").isNotNull() & F.col("week").between(F.lit(1), F.col("n_weeks")))
        .select(*EXP, "location_id", "week").distinct()
        .groupBy(*EXP).agg(F.count(F.lit(1)).cast("bigint").alias("present"))
    )
    has_rows = obs.select(*EXP).distinct()
    out = (
        has_rows.join(plan, EXP)
        .join(n_stores, EXP, "left")
        .join(weeks, EXP, "left")
        .select(
            *EXP,
            F.coalesce("n_stores", F.lit(0)).cast("bigint").alias("n_stores"),
            (F.coalesce("n_stores", F.lit(0)) * F.col("n_weeks")).cast("bigint").alias("expected"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        )
    )
    return out.withColumn("missing", F.col("expected") - F.col("present"))


def experiment_catalog_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Each planned experiment beside what its clean observations show."""
    week = F.col("week")
    obs = observations(spark, base).groupBy(*EXP, "arm", "location_id", week_block(week).alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"), week_bits(week).alias("_weeks"))
    obs = write_parquet(obs, fresh_path(spark, "store-weeks"))
    plan = tables.experiments(spark, base).select(
        "experiment_id", F.lower(strip_ws(F.col("status"))).alias("status"), "n_weeks", "n_arms"
    )
    per_arm = obs.groupBy(*EXP, "arm").agg(F.sum("_n").alias("_rows"))
    arm_side = per_arm.join(plan.select("experiment_id", F.col("n_arms").alias("_planned")), EXP).groupBy(*EXP).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("arms_observed"),
        F.sum(F.when((F.col("arm") < 1) | (F.col("arm") > F.col("_planned")), F.col("_rows")).otherwise(0))
        .cast("bigint").alias("unplanned_arm_rows"),
    )
    blocks = obs.filter(F.col("_block").isNotNull()).groupBy(*EXP, "_block").agg(F.bit_or("_weeks").alias("_weeks"))
    weeks = blocks.groupBy(*EXP).agg(F.sum(F.bit_count("_weeks")).cast("bigint").alias("weeks_observed"))
    stores = obs.filter(F.col("location_id").isNotNull()).select(*EXP, "location_id").distinct().groupBy(*EXP).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stores")
    )
    out = plan.join(arm_side, EXP, "left").join(weeks, EXP, "left").join(stores, EXP, "left")
    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        *EXP, "status", "n_weeks", "n_arms", zero("n_rows"), zero("arms_observed"), zero("weeks_observed"),
        zero("n_stores"), zero("unplanned_arm_rows"),
    )
