"""Checks of winners on small cases worked out by hand or by trying all possibilities."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from armstats.operators.anova import anova
from armstats.operators.panel import panel_anova
from armstats.operators.resampling import resample
from armstats.plans.validation import lift_intervals, rollout_validation

SCHEMA = "experiment_id long, arm long, location_id long, x double"


def every_lift(winner, runner_up):
    """The lift of all equally likely resamples; each arm is a list of stores, each store a list of values."""
    def means(stores):
        picks = itertools.product(stores, repeat=len(stores))
        return [sum(map(sum, pick)) / sum(map(len, pick)) for pick in picks]

    return [(100 * (a - b) / b, a > b) for a in means(winner) for b in means(runner_up) if b]


def test_interval_bounds_hold_over_all_resamples(spark):
    rng = random.Random(6)
    cases = {k: [[[rng.uniform(5 + 2 * arm, 20) for _ in range(rng.randrange(1, 4))] for _ in range(rng.randrange(2, 5))]
                 for arm in (0, 1, 0)] for k in range(12)}
    cases[12] = [[[1.0], [3.0]], [[1.0], [-1.0], [0.0]]]
    rows = [(k, arm, 10 * arm + store, x) for k, arms in cases.items() for arm, stores in enumerate(arms)
            for store, values in enumerate(stores) for x in values]
    found = lift_intervals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(cases)
    for row in found:
        arms = cases[row.experiment_id]
        if row.lift_pct is None:
            assert row.lower is None
            continue
        lifts = every_lift(arms[row.winner], arms[row.runner_up])
        near = 1e-9 * max(abs(lift) for lift, _ in lifts)
        share = lambda test: sum(map(test, lifts)) / len(lifts)
        assert share(lambda one: one[0] < row.lower - near) <= 0.04 and share(lambda one: one[0] <= row.lower + near) >= 0.01
        assert share(lambda one: one[0] > row.upper + near) <= 0.04 and share(lambda one: one[0] >= row.upper - near) >= 0.01
        assert row.ahead_share == pytest.approx(share(lambda one: one[1]), abs=0.05)


def test_no_interval_without_two_stores_and_finite_sales(spark):
    rows = [(1, 1, 1, 5.0), (1, 2, 2, 4.0), (1, 2, 3, 4.5), (2, 1, 1, float("inf")), (2, 1, 2, 3.0), (2, 2, 3, 1.0), (2, 2, 4, 1.0),
            (3, 1, 1, 1.0)]
    found = {r.experiment_id: r for r in lift_intervals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(found) == [1, 2]
    assert found[1].lift_pct == pytest.approx(100 * 0.75 / 4.25) and found[2].lift_pct == float("inf")
    assert all((r.lower, r.upper, r.ahead_share) == (None, None, None) for r in found.values())


def test_blocks_draw_like_the_whole_group(spark):
    units = spark.range(300).selectExpr("1L as g", "id as unit", "cast(id as double) as total", "1L as n")
    spread = {}
    for block in (300, 20):
        rows = resample(units, ["g"], "unit", draws=2000, block=block).collect()
        assert len(rows) == 2000 and all(row.n == 300 for row in rows)
        totals = sorted(row.total / 300 for row in rows)
        spread[block] = (sum(totals) / 2000, totals[50], totals[-50])
    assert spread[20] == pytest.approx(spread[300], abs=1.5)  # standard deviation of the mean: 5


def least_squares(units):
    """(f, df1, df2) by fitting dummy columns for markets, then for markets and arms."""
    y = np.array([x for *_, x in units])
    columns = {m: [float(market == m) for market, _, _ in units] for m in {u[0] for u in units}}
    arms = {("arm", a): [float(arm == a) for _, arm, _ in units] for a in {u[1] for u in units}}

    def fit(found):
        matrix = np.array(list(found.values())).T
        solved, _, rank, _ = np.linalg.lstsq(matrix, y, rcond=None)
        return ((y - matrix @ solved) ** 2).sum(), rank

    (r0, rank0), (r1, rank1) = fit(columns), fit(columns | arms)
    df1, df2 = rank1 - rank0, len(y) - rank1
    return (((r0 - r1) / df1) / (r1 / df2) if df1 and df2 and r0 > 1e-12 else None), df1, df2


def test_panel_anova_equals_least_squares(spark):
    rng = random.Random(8)
    cases = {}
    for k in range(25):
        links = {m: rng.sample(range(4), rng.randrange(1, 4)) for m in range(rng.randrange(1, 6))}  # arms of each market
        cases[k] = [(m, a, 10 * m + a + rng.gauss(0, 1)) for m, arms in links.items() for a in arms for _ in range(rng.randrange(1, 4))]
    cases[25] = [(1, 1, 0.1), (1, 2, 0.1), (1, 2, 0.1), (2, 1, 0.7), (2, 2, 0.7)]  # nothing differs within markets
    rows = [(k, *unit) for k, units in cases.items() for unit in units]
    table = spark.createDataFrame(rows, "k long, market long, arm long, x double")
    found = {row.k: row for row in panel_anova(table, ["k"], "market").collect()}
    assert sorted(found) == sorted(cases)
    for k, units in cases.items():
        f, df1, df2 = least_squares(units)
        row = found[k]
        assert (row.n_units, row.n_blocks, row.df1, row.df2) == (len(units), len({u[0] for u in units}), df1, df2)
        assert row.f == (f if f is None else pytest.approx(f, rel=1e-7))
    moved = table.withColumn("x", F.col("x") + F.when(F.col("market") == 1, 1000).otherwise(0))
    for row in panel_anova(moved, ["k"], "market").collect():
        assert row.f == (found[row.k].f and pytest.approx(found[row.k].f, rel=1e-7))


def test_panel_anova_of_exact_fits_and_one_market(spark):
    exact = [(1, m, a, float(m * 10 + a)) for m in (1, 2) for a in (1, 2) for _ in range(2)]
    single = [(2, 1, a, float(a * k)) for a in (1, 2, 3) for k in (1, 2, 4)]
    endless = [(3, 1, a, x) for a in (1, 2) for x in (1.0, float("inf"))]
    table = spark.createDataFrame(exact + single + endless, "k long, market long, arm long, x double")
    found = {row.k: row for row in panel_anova(table, ["k"], "market").collect()}
    assert (found[1].f, found[1].p_value, found[1].df1, found[1].df2) == (float("inf"), 0.0, 1, 5)
    plain = anova(table.filter("k = 2").withColumnRenamed("k", "case"), ["case"]).first()
    assert (found[2].f, found[2].p_value) == pytest.approx((plain.f, plain.p_value))
    assert (found[3].f, found[3].p_value) == (None, None)


def plain_validation(rows):
    def ranked(rows):
        values = defaultdict(list)
        for _, _, arm, x in rows:
            values[arm].append(x)
        return sorted(values, key=lambda arm: (-sum(values[arm]) / len(values[arm]), arm)), {a: sum(v) / len(v) for a, v in values.items()}

    order, _ = ranked(rows)
    result = order[:2]
    for part in (0, 1):
        parts = sorted({row[part] for row in rows if row[part] is not None})
        means = [ranked([row for row in rows if row[part] == one])[1] for one in parts]
        both = [m for m in means if order[0] in m and order[1] in m]
        without = [ranked([row for row in rows if row[part] != one])[0][:1] for one in parts]
        result += [len(both), sum(m[order[0]] > m[order[1]] for m in both), [one for one, new in zip(parts, without) if new != order[:1]]]
    return tuple(result)


def test_rollout_validation_equals_reruns_without_each_part(spark):
    rng = random.Random(9)
    cases = {k: [(rng.randrange(4), rng.choice([1, 2, 3, None]), rng.randrange(1, 4), float(rng.randrange(1, 60)) + rng.random())
                 for _ in range(rng.randrange(4, 25))] for k in range(30)}
    cases[30] = [(1, 1, 1, 5.0), (1, 1, 2, 3.0)]  # nothing is left without the only market
    cases = {k: rows for k, rows in cases.items() if len({row[2] for row in rows}) > 1}
    table = spark.createDataFrame([(k, *row) for k, rows in cases.items() for row in rows] + [(99, 1, 1, 1, 1.0)],
                                  "experiment_id long, market_id long, week long, arm long, x double")
    found = {row[0]: tuple(row[1:]) for row in rollout_validation(table).collect()}
    assert found == {k: plain_validation(rows) for k, rows in cases.items()}
