"""Replayed reports and adjustment for earlier sales, against plain computations.  All observations are made up."""

import datetime as dt
import random

import numpy as np
import pytest
from armstats.plans.history import history_adjusted_results

UTC = dt.timezone.utc


def test_adjustment_takes_out_what_stores_sold_before(spark):
    rng = random.Random(5)
    first, second = dt.date(2025, 1, 6), dt.date(2025, 2, 3)  # four weeks apart
    level = {store: rng.uniform(20, 80) for store in range(40)}
    rows = [(1, first, store, 1, week, level[store] + rng.gauss(0, 1)) for store in range(30) for week in (1, 4, 5, None)]
    rows += [(1, first, 31, 1, 1, float("inf"))]
    rows += [(2, second, store, 1 + (store % 3 == 0), week, level[store] + 5 * (store % 3 == 0) + rng.gauss(0, 1))
             for store in range(40) for week in (1, 2)]
    table = spark.createDataFrame(rows, "experiment_id long, start_date date, location_id long, arm long, week long, x double")
    found = {row.experiment_id: row for row in history_adjusted_results(table).collect()}
    assert (found[1].n_units, found[1].n_with_prior, found[1].slope) == (31, 0, 0.0)

    y, prior = {}, {}
    for store in range(40):
        y[store] = np.mean([r[5] for r in rows if r[0] == 2 and r[2] == store])
        prior[store] = np.mean([r[5] for r in rows if r[0] == 1 and r[2] == store and r[4] in (1, 4)]) if store < 30 else None
    usual = np.mean([p for p in prior.values() if p is not None])
    p = np.array([usual if prior[s] is None else prior[s] for s in range(40)])
    arm = np.array([s % 3 == 0 for s in range(40)])
    matrix = np.array([arm, ~arm, p], dtype=float).T
    slope = np.linalg.lstsq(matrix, np.array([y[s] for s in range(40)]), rcond=None)[0][2]
    moved = np.array([y[s] for s in range(40)]) - slope * (p - p.mean())
    row = found[2]
    assert (row.n_units, row.n_with_prior, row.winner, row.runner_up) == (40, 30, 2, 1)
    assert row.slope == pytest.approx(slope)
    assert row.lift_pct == pytest.approx(100 * (moved[arm].mean() / moved[~arm].mean() - 1))
