"""Cleaning rules on a small dirty feed, and the split into clean and rejected rows."""

from pyspark.sql import functions as F

from armstats.sources.cleaning import clean_rows, rejected_rows
from armstats.sources.tables import CAMPAIGN_ROWS_SCHEMA

# (promotion, sales_in_thousands, expected reason or None, expected x)
CASES = [
    ("1", "10.5", None, 10.5),
    ("1", " 1.5 ", None, 1.5),
    ("2", "1e3", None, 1000.0),
    ("2", "-4", None, -4.0),
    (None, "7", "missing_arm", None),
    ("NA", "7", "missing_arm", None),
    ("  ", "7", "missing_arm", None),
    (" 2 ", "45.10e0", None, 45.1),
    ("1", None, "missing_metric", None),
    ("1", "", "missing_metric", None),
    ("1", "abc", "bad_metric", None),
    ("2", "nan", "missing_metric", None),
    ("2", "1d", "bad_metric", None),
    ("2", "0x1p3", "bad_metric", None),
    ("2", "1,000", "bad_metric", None),
    ("2", "$45.10", "bad_metric", None),
    ("3", "inf", None, float("inf")),
    ("3", "-Infinity", None, float("-inf")),
    ("3", "12.5 extra words", "bad_metric", None),
    ("1.0", "5", "bad_arm", None),
    ("x1", "5", "bad_arm", None),
    ("+4", ".5", None, 0.5),
    ("99999999999999999999999", "5", "bad_arm", None),
]


def raw_frame(spark):
    rows = []
    for i, (promo, sales, _, _) in enumerate(CASES):
        rows.append((7, 1, "Small", 100 + i, None, promo, 1, sales, None, "uploads/a.csv", i))
    return spark.createDataFrame(rows, CAMPAIGN_ROWS_SCHEMA).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2025-03-01 10:00:00"))
    )


def test_clean_and_rejected_partition_the_input(spark):
    raw = raw_frame(spark)
    clean = {r["line_no"]: r for r in clean_rows(raw).collect()}
    rejected = {r["line_no"]: r["reason"] for r in rejected_rows(raw).collect()}
    assert set(clean).isdisjoint(rejected)
    assert set(clean) | set(rejected) == set(range(len(CASES)))
    for i, (_, _, reason, x) in enumerate(CASES):
        if reason is None:
            assert clean[i]["x"] == x, CASES[i]
        else:
            assert rejected[i] == reason, CASES[i]
    assert clean[7]["arm"] == 2 and clean[21]["arm"] == 4


def test_clean_keeps_repeats_and_other_nulls(spark):
    raw = raw_frame(spark)
    doubled = raw.unionByName(raw)
    assert clean_rows(doubled).count() == 2 * clean_rows(raw).count()
    assert clean_rows(raw).filter(F.col("age_of_store").isNull()).count() == clean_rows(raw).count()


def test_cleaning_is_a_single_narrow_stage(spark):
    plan = clean_rows(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
