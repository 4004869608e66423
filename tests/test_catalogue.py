"""The catalogue summary counts weeks, stores and arms from one small table."""

from armstats.plans import quality
from armstats.sources.tables import CAMPAIGN_ROWS_SCHEMA, table_path


def test_catalogue_summary_keeps_a_row_for_each_store_and_arm(spark, scratch, monkeypatch):
    weeks = [*range(1, 13), 12, None]
    rows = [(7, 1, "Small", store, 3, "1", week, "2.5", None, "a.csv", 1) for store in (1, 2, None) for week in weeks]
    spark.createDataFrame(rows, CAMPAIGN_ROWS_SCHEMA).write.parquet(table_path(scratch, "campaign_rows"))
    spark.createDataFrame([(7, " Closed", 12, 2), (8, "draft", 4, 3)], "experiment_id long, status string, n_weeks int, n_arms int").write.parquet(
        table_path(scratch, "experiments"))
    kept = []
    write = quality.write_parquet
    monkeypatch.setattr(quality, "write_parquet", lambda *rest: kept.append(write(*rest)) or kept[-1])
    found = {tuple(row) for row in quality.experiment_catalog_summary_job(spark, scratch).collect()}
    assert found == {(7, "closed", 12, 2, 42, 1, 12, 2, 0), (8, "draft", 4, 3, 0, 0, 0, 0, 0)}
    assert kept[0].filter("_block is not null").count() == 3
