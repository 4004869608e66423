"""Cases in which rows or exact values were once lost."""

import pytest
from pyspark.sql import functions as F

from armstats.operators.anova import anova
from armstats.operators.assumptions import shapiro_wilk
from armstats.operators.moments import arm_kpi
from armstats.operators.ranking import leaderboard, winner_lift
from armstats.sources import tables
from armstats.sources.cleaning import clean_rows
from armstats.sources.csv_files import load_campaign_csv
from armstats.streaming import feeds


def test_ingest_keeps_rows_whatever_order_files_arrive_in(spark, data_dir, scratch):
    raw = tables.campaign_rows(spark, f"{data_dir}/sf0.001")
    source, out, progress = scratch + "/feed", scratch + "/out", scratch + "/progress"
    raw.filter("week % 2 = 0").repartition(4).write.parquet(source)
    feeds.ingest_clean(spark, source, out, progress, files_per_batch=2)
    raw.filter("week % 2 = 1 or week is null or week = 2").repartition(4).write.mode("append").parquet(source)
    feeds.ingest_clean(spark, source, out, progress, files_per_batch=2)
    found, expected = feeds.clean_table(spark, out), clean_rows(raw).distinct()
    assert found.count() == expected.count()
    assert found.exceptAll(expected.select(*found.columns)).isEmpty()


def test_csv_quotes_and_bad_lines(spark, scratch):
    header = ",".join(tables.RAW_COLUMNS)
    good = '1,2,"Small ""S""",3,4,1,1,10.5,2025-01-05T00:00:00Z,"a,b.csv",7'
    spark.createDataFrame([(f"{header}\n{good}\n1,2,3",)], "value string").coalesce(1).write.text(scratch + "/csv")
    rows, quarantine = load_campaign_csv(spark, scratch + "/csv")
    assert rows.count() == len(rows.collect()) == 1
    assert rows.first().market_size == 'Small "S"' and rows.first().source_file == "a,b.csv"
    assert quarantine.count() == 1 and quarantine.first().raw_line == "1,2,3"


@pytest.mark.parametrize("value", [0.1, 45.1])
def test_constant_values_have_no_test_result(spark, value):
    rows = [(1, arm, value) for arm, n in ((1, 3), (2, 7), (3, 11)) for _ in range(n)]
    obs = spark.createDataFrame(rows, "experiment_id long, arm long, x double")
    row = anova(obs, ["experiment_id"]).first()
    assert row.f is None and row.p_value is None
    assert {(r.w, r.p_value) for r in shapiro_wilk(obs, ["experiment_id"]).collect()} == {(None, None)}


def test_csv_line_breaks_and_original_text(spark, scratch):
    header = ",".join(tables.RAW_COLUMNS)
    good = '1,2,"Small\nsize",3,4,1,1,"10\n.5",2025-01-05T00:00:00Z,a.csv,7'
    bad = ['1,2," Small ",3,4,1,one,"1""0",2025-01-05T00:00:00Z,a.csv,8', '1,2,"Sm\nall",3,4']
    spark.createDataFrame([("\n".join([header, bad[0], good, bad[1]]),)], "value string").coalesce(1).write.text(scratch + "/csv")
    rows, quarantine = load_campaign_csv(spark, scratch + "/csv")
    assert [(r.market_size, r.sales_in_thousands, r.line_no) for r in rows.collect()] == [("Small\nsize", "10\n.5", 7)]
    assert sorted((r.reason, r.raw_line) for r in quarantine.collect()) == [("bad_value", bad[0]), ("field_count", bad[1])]


def test_ingest_goes_on_after_a_batch_without_clean_rows(spark, data_dir, scratch):
    raw = tables.campaign_rows(spark, f"{data_dir}/sf0.001")
    source, out, progress = scratch + "/feed", scratch + "/out", scratch + "/progress"
    raw.limit(50).withColumn("promotion", F.lit("NA")).coalesce(1).write.parquet(source)
    feeds.ingest_clean(spark, source, out, progress)
    assert feeds.clean_table(spark, out).isEmpty()
    raw.coalesce(1).write.mode("append").parquet(source)
    feeds.ingest_clean(spark, source, out, progress)
    found = spark.read.parquet(out)
    assert found.count() == clean_rows(raw).distinct().count()
    assert found.select("_metadata.file_path").distinct().count() == found.select("batch", "load_date").distinct().count()


@pytest.mark.parametrize("value", [0.1, 45.1])
def test_equal_constant_arms_tie_in_batch_and_stream(spark, value, scratch):
    raw = spark.createDataFrame([(1, str(arm), str(value), k) for arm, n in ((2, 7), (1, 3)) for k in range(n)],
                                "experiment_id long, promotion string, sales_in_thousands string, line_no long")
    raw = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in tables.CAMPAIGN_ROWS_SCHEMA.fields])
    best = winner_lift(leaderboard(arm_kpi(clean_rows(raw), ["experiment_id"]), ["experiment_id"]), ["experiment_id"]).first()
    assert (best.winner, best.runner_up, best.lift_pct) == (1, 2, 0.0)
    raw.write.parquet(scratch + "/feed")
    feeds.results_stream(spark, scratch + "/feed", raw.select("experiment_id").distinct(), scratch + "/out", scratch + "/progress")
    row = spark.read.parquet(scratch + "/out").first()
    assert (row.winner, row.f, row.p_value, row.action) == (1, None, None, "test_more")
