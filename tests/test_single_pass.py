"""Queries built on per-arm moments read the observations once, and give known values."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from armstats.functions.normal import ndtri_lower
from armstats.operators import decisions
from armstats.operators.moments import arm_moments
from armstats.operators.quantiles import box_summary
from armstats.operators.summary import analysis_summary


@pytest.fixture(scope="module")
def two_groups(spark):
    """Group 1 has arms that differ, group 2 has arms that do not; one row lacks its group."""
    values = {(1, 1): [11, 12, 13, 14, 20], (1, 2): [4, 6, 7, 11], (1, 3): [9, 10, 11, 12, 14, 16],
              (2, 1): [1, 2, 3], (2, 2): [1, 2, 4], (None, 1): [1]}
    rows = [(*key, float(x)) for key, xs in values.items() for x in xs]
    return spark.createDataFrame(rows, "g bigint, arm bigint, x double")


def test_digest_lists_the_best_arms_in_order(two_groups):
    moments = arm_moments(two_groups.filter("g = 1"), ["g"])
    row = analysis_summary(moments, ["g"], "arm", decisions.top_lines(2).alias("lines")).withColumn(
        "digest", decisions.digest_text(*map(F.col, ("lines", "f", "p_value", "lift_pct", "tier")))).first()
    assert row["lines"] == ["1. promotion 1: mean 14.00, n 5", "2. promotion 3: mean 12.00, n 6"]
    assert row["digest"] == ("Top arms: 1. promotion 1: mean 14.00, n 5; 2. promotion 3: mean 12.00, n 6"
                             " | F = 6.1818; p = 1.428E-2; lift = 16.67%; evidence = moderate")


@pytest.mark.parametrize("p, name", [(0.0009, "very_strong"), (0.001, "strong"), (0.01, "moderate"), (0.05, "none"),
                                     (None, "none")])
def test_tier_thresholds(spark, p, name):
    row = spark.range(1).select(decisions.tier(F.lit(p).cast("double")).alias("tier")).first()
    assert row["tier"] == name


def test_box_numbers_count_repeats_over_many_slices(spark):
    values = [v % 97 for v in range(3000)] + [500] * 7
    df = spark.createDataFrame([(1, float(v)) for v in values], "arm bigint, x double")
    row = box_summary(df, ["arm"], "x").first()
    q1, median, q3 = np.percentile(values, [25, 50, 75])
    assert (row["n"], row["q1"], row["median"], row["q3"]) == (3007, q1, median, q3)
    assert (row["whisker_low"], row["whisker_high"], row["n_outliers"]) == (0, 96, 7)


def test_normal_quantiles():
    q = np.concatenate((np.geomspace(1e-300, 0.5, 400), np.linspace(0.01, 0.5, 400)))
    expected = [NormalDist().inv_cdf(one) for one in q]
    assert ndtri_lower(q) == pytest.approx(expected, rel=1e-13, abs=1e-15)
