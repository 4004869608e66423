"""Known values of the tests on a small unbalanced experiment and textbook samples."""

import math

import pytest
from pyspark.sql import functions as F
from armstats.operators.anova import anova
from armstats.operators.assumptions import levene, shapiro_wilk
from armstats.operators.moments import arm_moments
from armstats.operators.quantiles import box_summary, describe
from armstats.operators.regression import ols_one_factor
from armstats.plans import experiments as ex
from armstats.sources import tables

UNBALANCED = {1: [11, 12, 13, 14, 20], 2: [4, 6, 7, 11], 3: [9, 10, 11, 12, 14, 16]}


def unbalanced(spark, group=1):
    rows = [(group, a, float(v)) for a, vals in UNBALANCED.items() for v in vals]
    return spark.createDataFrame(rows, "g bigint, arm bigint, x double")


def by_arm(rows):
    return {r["arm"]: r for r in rows}


def test_anova_unbalanced(spark):
    r = anova(unbalanced(spark), ["g"]).collect()[0]
    assert r["ssb"] == pytest.approx(113.333333, abs=1e-5)
    assert r["ssw"] == pytest.approx(110.0)
    assert (r["df1"], r["df2"]) == (2, 12)
    assert r["f"] == pytest.approx(6.181818, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.014277, abs=1e-6)


def test_levene_centres_on_median(spark):
    r = levene(unbalanced(spark), ["g"]).collect()[0]
    assert r["w"] == pytest.approx(0.015009, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.985121, abs=1e-6)
    assert r["equal_variance"] is True


def test_shapiro_wilk_small_arms(spark):
    rows = by_arm(shapiro_wilk(unbalanced(spark), ["g"]).collect())
    expected = {1: (0.835788, 0.153613), 2: (0.952784, 0.733541), 3: (0.959583, 0.816519)}
    for arm, (w, p) in expected.items():
        assert rows[arm]["w"] == pytest.approx(w, abs=1e-6)
        assert rows[arm]["p_value"] == pytest.approx(p, abs=1e-6)
        assert rows[arm]["p_reliable"] is True


@pytest.mark.parametrize(
    "values, w, p",
    [
        ([1, 2, 4], 0.964286, 0.636887),
        ([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], 0.788815, 0.006704),
        ([i * i for i in range(1, 21)], 0.906131, 0.053810),
    ],
)
def test_shapiro_wilk_known(spark, values, w, p):
    df = spark.createDataFrame([(1, 1, float(v)) for v in values], "g bigint, arm bigint, x double")
    r = shapiro_wilk(df, ["g"]).collect()[0]
    assert r["w"] == pytest.approx(w, abs=1e-6)
    assert r["p_value"] == pytest.approx(p, abs=1e-6)


def test_shapiro_wilk_nulls(spark):
    rows = [(1, 1, 5.0), (1, 2, 1.0), (1, 2, 2.0), (1, 3, 2.0), (1, 3, 2.0), (1, 3, 2.0),
            (1, 4, 1.0), (1, 4, float("inf")), (1, 4, 3.0)]
    df = spark.createDataFrame(rows, "g bigint, arm bigint, x double")
    out = by_arm(shapiro_wilk(df, ["g"]).collect())
    for arm in (1, 2, 3, 4):
        assert out[arm]["w"] is None and out[arm]["p_value"] is None and out[arm]["is_normal"] is None


def test_ols_unbalanced(spark):
    rows = by_arm(ols_one_factor(arm_moments(unbalanced(spark), ["g"]), ["g"]).collect())
    assert rows[1]["is_intercept"] and not rows[2]["is_intercept"]
    assert [rows[a]["coef"] for a in (1, 2, 3)] == pytest.approx([14, -7, -2])
    assert [rows[a]["std_err"] for a in (1, 2, 3)] == pytest.approx([1.354006, 2.031010, 1.833333], abs=1e-6)
    assert rows[3]["r2"] == pytest.approx(0.507463, abs=1e-6)


def test_describe_unbalanced(spark):
    r = describe(unbalanced(spark), ["g"], "x").collect()[0]
    assert r["n"] == 15
    assert r["mean"] == pytest.approx(11.333333, abs=1e-6)
    assert r["std"] == pytest.approx(3.994043, abs=1e-6)
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"]) == (4, 9.5, 11, 13.5, 20)


def test_box_summary_known(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "arm bigint, x double")
    r = box_summary(df, ["arm"], "x").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1, 7, 1)


def test_statistics_ignore_shift_and_scale(spark):
    base = unbalanced(spark)
    moved = base.withColumn("x", F.col("x") * 3.5 + 1000.0)
    f0 = anova(base, ["g"]).collect()[0]["f"]
    f1 = anova(moved, ["g"]).collect()[0]["f"]
    w0 = levene(base, ["g"]).collect()[0]["w"]
    w1 = levene(moved, ["g"]).collect()[0]["w"]
    assert f1 == pytest.approx(f0, rel=1e-9)
    assert w1 == pytest.approx(w0, rel=1e-9)
    assert math.isfinite(f1)


def sw_statistic_direct(values):
    """W from the sorted sample, with the same normal scores and coefficient corrections."""
    import numpy as np

    from armstats.functions.normal import blom_scores
    from armstats.operators.assumptions import SW_AN1_POLY, SW_AN_POLY

    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    m = blom_scores(np.arange(1, n + 1, dtype=float), np.full(n, float(n)))
    s = float((m * m).sum())
    u = 1 / math.sqrt(n)
    an = m[-1] / math.sqrt(s) + np.polyval(SW_AN_POLY[::-1], u)
    an1 = m[-2] / math.sqrt(s) + np.polyval(SW_AN1_POLY[::-1], u)
    phi = (s - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
    a = m / math.sqrt(phi)
    a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    return float((a @ x) ** 2 / ((x - x.mean()) ** 2).sum())


def test_shapiro_wilk_long_tied_runs(spark, monkeypatch):
    import random

    import armstats.operators.assumptions as assumptions

    rng = random.Random(3)
    arms = {
        1: [0.0] * 400 + [round(rng.gauss(0, 1), 2) for _ in range(150)] + [5.0] * 40,
        2: [round(rng.gauss(10, 3), 1) for _ in range(300)],
    }
    rows = [(1, a, v) for a, vals in arms.items() for v in vals]
    df = spark.createDataFrame(rows, "g bigint, arm bigint, x double")
    whole = by_arm(shapiro_wilk(df, ["g"]).collect())
    monkeypatch.setattr(assumptions, "SW_RUN_PIECE", 7)
    pieces = by_arm(shapiro_wilk(df, ["g"]).collect())
    for arm, vals in arms.items():
        assert whole[arm]["n"] == len(vals)
        assert whole[arm]["w"] == pytest.approx(sw_statistic_direct(vals), rel=1e-12)
        assert pieces[arm]["w"] == pytest.approx(whole[arm]["w"], rel=1e-12)
        assert pieces[arm]["p_value"] == pytest.approx(whole[arm]["p_value"], rel=1e-9)


def test_headline_numbers_and_assumptions_of_a_small_feed(spark, scratch):
    """The feed is made up for the test: experiment 1 has three arms, experiment 2 one."""
    arms = {(1, 1): (11, 12, 13, 14, 20), (1, 2): (4, 6, 7, 11), (1, 3): (9, 10, 11, 12, 14, 16), (2, 1): (5, 5)}
    rows = [(e, 7, "Small", k, 1, str(arm), 0 if e == 2 else 1 + k % 2, str(x), None, "a.csv", k)
            for (e, arm), values in arms.items() for k, x in enumerate(values)]
    spark.createDataFrame(rows, tables.CAMPAIGN_ROWS_SCHEMA).write.parquet(scratch + "/campaign_rows.parquet")
    one = lambda job: {row.experiment_id: row for row in job(spark, scratch).collect()}
    headline = one(ex.headline_metrics_job)
    assert (headline[1].n_rows, headline[1].n_arms, headline[2].n_rows, headline[2].p_value) == (15, 3, 2, None)
    assert headline[1].p_value == pytest.approx(0.014277, abs=1e-6)
    checks = one(ex.assumption_checks_job)
    assert tuple(checks[1])[1:] == (3, 0, 0, True, True) and tuple(checks[2])[1:] == (1, 0, 1, None, None)
    test = one(ex.winner_vs_runner_up_job)[1]
    assert (test.winner, test.runner_up, test.meandiff, test.reject) == (1, 3, 2.0, False)
    assert test.p_adj == pytest.approx(0.5373, abs=1e-4)
    weeks = {(r.experiment_id, r.through_week): r for r in ex.cumulative_weekly_anova_job(spark, scratch).collect()}
    assert sorted(weeks) == [(1, 1), (1, 2)]  # week 0 alone gives no row
    assert weeks[1, 2].p_value == headline[1].p_value and weeks[1, 1].n_rows == 8
    for job in (ex.segment_anova_job, ex.market_anova_job, ex.location_level_anova_job):
        assert one(job)[1].f == pytest.approx(6.181818, abs=1e-6)
