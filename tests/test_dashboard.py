"""The dashboard of files with text labels shows what the single operators give for integer arms.

The upload lines are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F
from armstats.plans.dashboard import Dashboard, labelled_observations

ROWS = {"b": (11, 12, 13, 14, 20), "a": (4, 6, 7, 11), "Z z": (9, 10, 11, 12, 14, 16)}


@pytest.fixture()
def uploads(scratch):
    for number, lines in {1: [f"{v}, {arm} " for arm, values in ROWS.items() for v in values] + ["1,NA", "x,a", "5,other"],
                          2: ["1.5,a", "2.5,a"], 3: ["1,other"]}.items():
        os.makedirs(f"{scratch}/experiment_id={number}")
        with open(f"{scratch}/experiment_id={number}/sales.csv", "w", encoding="utf-8") as out:
            out.write("\n".join(["Sales,Arm", *lines]) + "\n")
    return scratch


def shown(spark, path, selected):
    rows = labelled_observations(spark, path, ["experiment_id"], "Arm", "Sales", selected)
    board = Dashboard(rows, ["experiment_id"])
    found = {(r.experiment_id, r.section, r.arm, r.other_arm, r.measure): r for r in board.tables().collect()}
    return found, {r.experiment_id: r.report for r in board.reports(F.lit("file")).collect()}


def test_sections_of_a_selection(spark, uploads):
    found, reports = shown(spark, uploads, list(ROWS))
    value = lambda *key: found[(1, *key)].value
    assert {key[0] for key in found} == {1, 2}
    assert (value("headline_metrics", None, None, "n_rows"), value("headline_metrics", None, None, "n_arms")) == (15, 3)
    assert value("describe_metric", None, None, "median") == 11 and value("describe_metric", None, None, "q3") == 13.5
    assert (value("arm_kpi", "Z z", None, "mean"), value("arm_kpi", "a", None, "n")) == (12, 4)
    assert value("shapiro_wilk", "b", None, "w") == pytest.approx(0.835788, abs=1e-6)
    assert found[1, "levene", None, None, "w"].p_value == pytest.approx(0.985121, abs=1e-6)
    assert found[1, "anova", None, None, "f"].p_value == pytest.approx(0.014277, abs=1e-6)
    pair = found[1, "gated_posthoc", "a", "b", "meandiff"]
    assert (pair.value, pair.p_value, pair.lower, pair.upper) == pytest.approx((7, 0.0124, 1.5815, 12.4185), abs=1e-4)
    assert sorted(key[2:4] for key in found if key[:2] == (1, "gated_posthoc")) == [("Z z", "a"), ("Z z", "b"), ("a", "b")]
    assert value("winner_lift", "b", "Z z", "lift_pct") == pytest.approx(16.666667)
    assert found[2, "winner_lift", "a", None, "lift_pct"].value is None
    assert found[2, "anova", None, None, "f"].value is None
    assert "Winner: promotion b has the highest mean sales (14.00)." in reports[1]


def test_all_arms_by_default_and_a_selection_per_file(spark, uploads):
    found, _ = shown(spark, uploads, None)
    assert {key[0] for key in found} == {1, 2, 3} and (1, "arm_kpi", "other", None, "mean") in found
    chosen = spark.createDataFrame([(1, "other"), (2, "a"), (3, "a")], "experiment_id int, arm string")
    found, _ = shown(spark, uploads, chosen)
    assert {(key[0], key[2]) for key in found if key[1] == "arm_kpi"} == {(1, "other"), (2, "a")}
    assert shown(spark, uploads, [])[0] == {}


def test_missing_columns_are_an_error(spark, uploads):
    with pytest.raises(ValueError, match="Promotion"):
        labelled_observations(spark, uploads, ["experiment_id"])
