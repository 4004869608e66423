"""Structured Streaming jobs over the observation feed.

The feed is a folder of Parquet files that grows as uploads arrive; files are
read oldest first, ``files_per_batch`` at a time, with the declared raw schema.
Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: file sinks commit each batch exactly once, and table
outputs are rewritten whole from the aggregation state on every batch, which
makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armstats.operators.moments import arm_kpi, arm_moments
from armstats.operators.summary import analysis_summary, with_catalog
from armstats.plans.quality import flag_late
from armstats.sources.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_rows
from armstats.sources.tables import CAMPAIGN_ROWS_SCHEMA

RESULT_COLUMNS = ["experiment_id", "n_rows", "n_arms", "f", "p_value", "winner", "runner_up", "lift_pct", "tier", "action"]


def feed(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed as a stream, oldest file first."""
    reader = spark.readStream.schema(CAMPAIGN_ROWS_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that :func:`ingest_clean` writes."""
    return _stored(spark, out_dir).select(*CLEAN_COLUMNS)


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored clean rows; the schema is declared, since there are no files before the first clean row."""
    return spark.read.schema(f"{CLEAN_SCHEMA}, load_date date, batch bigint").parquet(out_dir)


def ingest_clean(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Append the distinct clean rows of the feed to a Parquet table, in whatever order files arrive.

    Exact repeats (equal in every column) are kept once.  Copies of a row share
    its loaded_at, so a batch is compared with the stored rows of its own load
    dates only.  Each batch has its own folder, which a replay replaces.  A load
    date is written by one task, or by several if it is large.
    """
    def store(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        day = F.coalesce(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date"))
        rows = batch.select(*CLEAN_COLUMNS).withColumn("load_date", day).distinct().persist()
        try:
            fresh = rows
            if epoch:
                stored = _stored(session, out_dir).filter(F.col("batch") != epoch)
                same_days = stored.join(rows.select("load_date").distinct(), "load_date", "left_semi")
                fresh = rows.subtract(same_days.select(*rows.columns))
            fresh.hint("rebalance", "load_date").write.mode("overwrite").partitionBy("load_date").parquet(f"{out_dir}/batch={epoch}")
        finally:
            rows.unpersist()

    query = (
        clean_rows(feed(spark, source_dir, files_per_batch)).writeStream
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def _overwrite(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def arm_kpi_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Keep mean and count per experiment and arm current in a Parquet table."""
    kpi = arm_kpi(clean_rows(feed(spark, source_dir, files_per_batch)), ["experiment_id"])
    query = (
        kpi.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_overwrite(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def results_stream(spark: SparkSession, source_dir: str, experiments: DataFrame, out_dir: str,
                   checkpoint_dir: str, files_per_batch: int | None = None,
                   until_done: bool = True) -> StreamingQuery:
    """Keep every experiment's decision record current while the feed streams in.

    The stream keeps per-arm moments (count, mean, sum of squared deviations)
    as state; each batch recomputes the small results table from them.
    """
    moments = arm_moments(clean_rows(feed(spark, source_dir, files_per_batch)), ["experiment_id"])
    catalog = experiments.select("experiment_id")

    def publish(batch: DataFrame, _epoch: int) -> None:
        summary = analysis_summary(batch, ["experiment_id"])
        with_catalog(catalog, summary, ["experiment_id"]).select(*RESULT_COLUMNS).write.mode("overwrite").parquet(out_dir)

    query = (
        moments.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, until_done)


def late_arrivals_stream(spark: SparkSession, source_dir: str, experiments: DataFrame, out_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None,
                         until_done: bool = True) -> StreamingQuery:
    """Append raw rows that arrive more than two weeks after their week ended."""
    flagged = flag_late(feed(spark, source_dir, files_per_batch), experiments)
    query = (
        flagged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    return _run(query, until_done)
