"""Written outputs: latest-value merge, report export, CSV quarantine, one-file analysis."""

import os

import pytest
from armstats.sources.csv_files import load_campaign_csv

CLEAN_SCHEMA = (
    "experiment_id bigint, market_id bigint, market_size string, location_id bigint, age_of_store bigint, "
    "arm bigint, week bigint, x double, loaded_at timestamp, source_file string, line_no bigint"
)


def clean_frame(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _row(loc, week, x, ts, src="uploads/a.csv", line=1, arm=1):
    import datetime as dt
    return (1, 2, "Small", loc, 3, arm, week, x, dt.datetime.fromisoformat(ts), src, line)


def test_csv_quarantine(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    header = ("experiment_id,market_id,market_size,location_id,age_of_store,promotion,week,"
              "sales_in_thousands,loaded_at,source_file,line_no")
    lines = [
        header,
        '1,2, Small ,3,4," 1 ",1,12.50,2025-01-05T10:00:00.123456Z,uploads/a.csv,1',
        '1,2,,3,,"",2,,2025-01-05T10:00:00Z,uploads/a.csv,2',
        '1,2,Small,x3,4,1,1,12.50,2025-01-05T10:00:00Z,uploads/a.csv,3',
        '1,2,Small,3,4,1,1,12.50',
        '1,2,Small,3,4,1,1,12.50,not a time,uploads/a.csv,5',
    ]
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows, quarantine = load_campaign_csv(spark, folder)
    got = sorted(rows.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in got] == [1, 2]
    assert got[0]["market_size"] == " Small " and got[0]["promotion"] == " 1 "
    assert got[1]["market_size"] is None and got[1]["promotion"] == "" and got[1]["age_of_store"] is None
    assert got[1]["sales_in_thousands"] is None
    bad = quarantine.collect()
    assert len(bad) == 3
    assert {r["reason"] for r in bad} == {"bad_value", "field_count"}
    assert all(r["source_file"].endswith("part.csv") for r in bad)
