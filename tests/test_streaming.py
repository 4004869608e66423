"""Streams resume from saved progress and end equal to the batch results."""

import os

from pyspark.sql import functions as F

from armstats.plans.experiments import observations
from armstats.sources import tables
from armstats.sources.cleaning import CLEAN_COLUMNS
from armstats.streaming import feeds
from comparing import diff_rows


def test_ingest_and_kpi_survive_restart(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    raw = tables.campaign_rows(spark, base)
    ordered = raw.withColumn("_half", F.col("loaded_at") > F.lit("2025-10-01").cast("timestamp"))
    src = os.path.join(scratch, "feed")
    clean_out, kpi_out = os.path.join(scratch, "clean"), os.path.join(scratch, "kpi")
    ck1, ck2 = os.path.join(scratch, "ck1"), os.path.join(scratch, "ck2")
    # First run sees the early files only; the restart sees the rest as well.
    ordered.filter(~F.col("_half")).drop("_half").coalesce(1).write.mode("append").parquet(src)
    feeds.ingest_clean(spark, src, clean_out, ck1, files_per_batch=1)
    feeds.arm_kpi_stream(spark, src, kpi_out, ck2, files_per_batch=1)
    ordered.filter(F.col("_half")).drop("_half").coalesce(1).write.mode("append").parquet(src)
    feeds.ingest_clean(spark, src, clean_out, ck1, files_per_batch=1)
    feeds.arm_kpi_stream(spark, src, kpi_out, ck2, files_per_batch=1)
    feeds.ingest_clean(spark, src, clean_out, ck1, files_per_batch=1)

    expected = observations(spark, base).distinct().collect()
    got = spark.read.parquet(clean_out).select(*CLEAN_COLUMNS).collect()
    a, b = diff_rows(got, expected)
    assert not a and not b

    kpi = observations(spark, base).groupBy("experiment_id", "arm").agg(
        F.avg("x").alias("mean"), F.count("x").alias("n")
    ).select("experiment_id", "arm", F.when(~F.isnan("mean"), F.col("mean")).alias("mean"), "n")
    a, b = diff_rows(spark.read.parquet(kpi_out).collect(), kpi.collect())
    assert not a and not b
