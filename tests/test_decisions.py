"""Degenerate inputs through the whole decision record and the report."""

import math

import pytest
from pyspark.sql import functions as F

from armstats.operators.moments import arm_moments
from armstats.operators.summary import analysis_summary, report_column, with_catalog


def decide(spark, values):
    rows = [(1, arm, float(x)) for arm, xs in values.items() for x in xs]
    obs = spark.createDataFrame(rows, "g bigint, arm bigint, x double")
    catalog = spark.createDataFrame([(1,)], "g bigint")
    out = with_catalog(catalog, analysis_summary(arm_moments(obs, ["g"]), ["g"]), ["g"])
    return out.withColumn("report", report_column(F.lit("test"))).collect()[0]


def test_empty(spark):
    r = decide(spark, {})
    assert (r["n_rows"], r["n_arms"], r["action"], r["tier"]) == (0, 0, "no_data", "none")
    assert "No data remain" in r["report"]


def test_one_arm(spark):
    r = decide(spark, {1: [1, 2, 4]})
    assert r["f"] is None and r["p_value"] is None and r["lift_pct"] is None
    assert r["action"] == "add_arms" and r["winner"] == 1 and r["runner_up"] is None


def test_one_row_arm(spark):
    r = decide(spark, {1: [5], 2: [1, 2, 3]})
    assert r["f"] == pytest.approx(6.75)


def test_one_row_per_arm(spark):
    r = decide(spark, {1: [5], 2: [6]})
    assert r["p_value"] is None and r["action"] == "test_more"


def test_constant_arms(spark):
    r = decide(spark, {1: [2, 2, 2], 2: [3, 3, 3]})
    assert math.isinf(r["f"]) and r["p_value"] == 0.0 and r["action"] == "scale"


def test_all_equal(spark):
    r = decide(spark, {1: [2, 2, 2], 2: [2, 2, 2]})
    assert r["f"] is None and r["p_value"] is None and r["action"] == "test_more"


def test_tied_means(spark):
    r = decide(spark, {1: [1, 2, 3], 2: [0, 2, 4]})
    assert r["winner"] == 1 and r["lift_pct"] == 0.0
    assert r["f"] == 0.0 and r["p_value"] == pytest.approx(1.0)


def test_zero_base(spark):
    r = decide(spark, {1: [1, 2, 3], 2: [-1, 0, 1]})
    assert r["winner"] == 1 and r["runner_up"] == 2 and r["lift_pct"] is None


def test_report_states_the_numbers(spark):
    r = decide(spark, {1: [11, 12, 13, 14, 20], 2: [4, 6, 7, 11], 3: [9, 10, 11, 12, 14, 16]})
    text = r["report"]
    assert "promotion 1 " in text and "(14.00)" in text and "16.67%" in text
    assert "F = 6.1818" in text and "p = 1.428E-2" in text
    assert "Action: scale" in text and text.endswith("\n")
