"""Welch's test and the detectable lift against direct computations on small inputs."""

import math
from statistics import NormalDist, mean, variance

import pytest

from armstats.operators.anova import welch_anova
from armstats.operators.moments import arm_moments
from armstats.operators.power import detectable_lift, power_multiplier

ARMS = {1: [11, 12, 13, 14, 20], 2: [4, 6, 7, 11], 3: [9, 10, 11, 12, 14, 16]}


def frame(spark, arms, group=1):
    rows = [(group, a, float(v)) for a, vals in arms.items() for v in vals]
    return spark.createDataFrame(rows, "g bigint, arm bigint, x double")


def welch_direct(arms):
    k = len(arms)
    w = {a: len(v) / variance(v) for a, v in arms.items()}
    sw = sum(w.values())
    centre = sum(w[a] * mean(v) for a, v in arms.items()) / sw
    between = sum(w[a] * (mean(v) - centre) ** 2 for a, v in arms.items()) / (k - 1)
    h = sum((1 - w[a] / sw) ** 2 / (len(v) - 1) for a, v in arms.items())
    f = between / (1 + 2 * (k - 2) / (k * k - 1) * h)
    return f, (k * k - 1) / (3 * h)


def test_welch_matches_direct(spark):
    r = welch_anova(frame(spark, ARMS), ["g"]).collect()[0]
    f, df2 = welch_direct(ARMS)
    assert r["k"] == 3 and r["df1"] == 2
    assert r["f"] == pytest.approx(f, rel=1e-12)
    assert r["df2"] == pytest.approx(df2, rel=1e-12)
    # With two numerator degrees of freedom the F tail is (d2 / (d2 + 2 f)) ** (d2 / 2).
    assert r["p_value"] == pytest.approx((df2 / (df2 + 2 * f)) ** (df2 / 2), rel=1e-9)


def test_welch_two_arms_is_welch_t_squared(spark):
    arms = {1: [3, 5, 6, 9], 2: [7, 8, 12, 13, 15, 21]}
    r = welch_anova(frame(spark, arms), ["g"]).collect()[0]
    a, b = arms[1], arms[2]
    se2 = variance(a) / len(a) + variance(b) / len(b)
    t2 = (mean(a) - mean(b)) ** 2 / se2
    nu = se2 ** 2 / ((variance(a) / len(a)) ** 2 / (len(a) - 1) + (variance(b) / len(b)) ** 2 / (len(b) - 1))
    assert r["f"] == pytest.approx(t2, rel=1e-12)
    assert r["df2"] == pytest.approx(nu, rel=1e-12)


def test_welch_undefined_cases(spark):
    cases = {
        2: {1: [1, 2, 3]},                          # one arm
        3: {1: [1, 2, 3], 2: [5]},                  # an arm of one row
        4: {1: [1, 2, 3], 2: [4, 4, 4]},            # a constant arm
        5: {1: [1, 2, 3], 2: [4, float("inf")]},    # an infinite value
    }
    rows = []
    for g, arms in cases.items():
        rows += [(g, a, float(v)) for a, vals in arms.items() for v in vals]
    df = spark.createDataFrame(rows, "g bigint, arm bigint, x double")
    out = {r["g"]: r for r in welch_anova(df, ["g"]).collect()}
    for g in cases:
        assert out[g]["f"] is None and out[g]["p_value"] is None and out[g]["df2"] is None
    assert out[2]["df1"] is None and out[3]["df1"] == 1


def test_detectable_lift_matches_direct(spark):
    r = detectable_lift(arm_moments(frame(spark, ARMS), ["g"]), ["g"]).collect()[0]
    n = sum(len(v) for v in ARMS.values())
    mse = sum((len(v) - 1) * variance(v) for v in ARMS.values()) / (n - len(ARMS))
    z = NormalDist().inv_cdf(0.975) + NormalDist().inv_cdf(0.8)
    # Arm 1 (mean 14) leads arm 3 (mean 12).
    d = z * math.sqrt(mse * (1 / 5 + 1 / 6))
    assert (r["winner"], r["runner_up"], r["n_winner"], r["n_runner_up"]) == (1, 3, 5, 6)
    assert r["observed_diff"] == pytest.approx(2.0)
    assert r["observed_lift_pct"] == pytest.approx(100 * 2 / 12)
    assert r["detectable_diff"] == pytest.approx(d, rel=1e-12)
    assert r["detectable_lift_pct"] == pytest.approx(100 * d / 12, rel=1e-12)
    assert r["size_factor"] == pytest.approx((d / 2) ** 2, rel=1e-12)
    assert r["powered"] is False
    assert power_multiplier() == pytest.approx(2.8015852, abs=1e-7)


def test_detectable_lift_single_arm_and_ties(spark):
    rows = [(1, 1, 5.0), (1, 1, 7.0), (2, 1, 3.0), (2, 1, 5.0), (2, 2, 3.0), (2, 2, 5.0)]
    df = spark.createDataFrame(rows, "g bigint, arm bigint, x double")
    out = {r["g"]: r for r in detectable_lift(arm_moments(df, ["g"]), ["g"]).collect()}
    assert out[1]["runner_up"] is None and out[1]["detectable_diff"] is None and out[1]["powered"] is None
    assert (out[2]["winner"], out[2]["runner_up"]) == (1, 2)
    assert out[2]["observed_diff"] == 0 and out[2]["size_factor"] is None and out[2]["powered"] is False
