"""The weekly job gives the same tables however files arrive and wherever a run stops.

The upload lines are made up for the tests.
"""

import os

import pytest

from armstats.plans import weekly
from armstats.sources import tables
from armstats.sources.versions import Versions

HEADER = ",".join(tables.RAW_COLUMNS)
FIRST = [
    '1,2,Small,10,4,1,1,10.0,2025-01-05T00:00:00Z,uploads/a.csv,1',
    '1,2,Small,11,4,1,1,12.0,2025-01-05T00:00:00Z,uploads/a.csv,2',
    '1,2,Small,20,4,2,1,30.0,2025-01-05T00:00:00Z,uploads/a.csv,3',
    '1,2,Small,21,4,2,1,33.0,2025-01-05T00:00:00Z,uploads/a.csv,4',
    '1,2,Small,,4,2,1,99.0,2025-01-05T00:00:00Z,uploads/a.csv,5',
    '1,2,Small,22,4,NA,1,5,2025-01-05T00:00:00Z,uploads/a.csv,6',
    '1,2,broken',
]
SECOND = [
    '1,2,Small,20,4,2,1,1.0,2025-02-05T00:00:00Z,corrections/b.csv,1',
    '1,2,Small,21,4,2,1,2.0,2025-02-05T00:00:00Z,corrections/b.csv,2',
    '2,2,Small,21,4,1,1,2.0,2025-02-05T00:00:00Z,corrections/b.csv,3',
]
EXPECTED = [(1, 7 + 1, 1, 4, 2, 1, "scale"), (2, 1, 0, 1, 1, 1, "add_arms"), (3, 0, 0, 0, 0, None, "no_data")]


def add(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
        out.write("\n".join([HEADER, *lines]) + "\n")


def shown(rows):
    return sorted((r.experiment_id, r.n_raw, r.n_rejected, r.n_rows, r.n_arms, r.winner, r.action) for r in rows.collect())


@pytest.fixture()
def experiments(spark):
    return spark.createDataFrame([(1,), (2,), (3,)], "experiment_id long")


@pytest.mark.parametrize("order", [[FIRST, SECOND], [SECOND, FIRST], [FIRST + SECOND]])
def test_files_may_arrive_in_any_runs_and_order(spark, scratch, experiments, order):
    for number, lines in enumerate(order):
        add(scratch + "/in", f"{number}.csv", lines)
        found = weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments)
    assert shown(found) == EXPECTED
    assert shown(weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments)) == EXPECTED  # nothing new
    paths = {r.experiment_id: r.path for r in weekly.report_files(spark, scratch + "/out").collect()}
    assert sorted(paths) == [1, 2, 3]
    with open(paths[1].removeprefix("file:"), encoding="utf-8") as text:
        assert "Winner: promotion 1" in text.read()
    assert Versions(spark, scratch + "/out").read("unreadable").first().raw_line == "1,2,broken"

    add(scratch + "/in", "again.csv", FIRST)  # the same rows in another file
    again = shown(weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments))
    assert again == [(1, 14, 2, *EXPECTED[0][3:]), *EXPECTED[1:]]


@pytest.mark.parametrize("step", ["load_campaign_csv", "add_latest", "analysis_summary", "write_reports", "publish"])
def test_a_stopped_run_can_be_repeated(spark, scratch, experiments, monkeypatch, step):
    add(scratch + "/in", "a.csv", FIRST)
    weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments)
    before = shown(weekly.decisions(spark, scratch + "/out", experiments))
    add(scratch + "/in", "b.csv", SECOND)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Versions if step == "publish" else weekly, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments)
    assert shown(weekly.decisions(spark, scratch + "/out", experiments)) == before
    assert shown(weekly.refresh(spark, scratch + "/in", scratch + "/out", experiments)) == EXPECTED


def test_only_one_of_two_runs_at_once_takes_effect(spark, scratch):
    one, other = Versions(spark, scratch + "/t"), Versions(spark, scratch + "/t")
    one.publish({"n": [one.write("n", spark.range(3))]})
    with pytest.raises(RuntimeError, match="another run"):
        other.publish({"n": [other.write("n", spark.range(5))]})
    assert Versions(spark, scratch + "/t").read("n").count() == 3
