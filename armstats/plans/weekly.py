"""The weekly job: take in upload files, keep current values, decide and report.

All tables live under one folder and change by one switch at the end of a run
(:mod:`armstats.sources.versions`), together with the record of files taken up.
A run that fails can therefore be repeated: it finds the same files still to be
taken up, and nothing of the failed run in use.

=============  ==================================================================
files          upload files taken up: file, changed_at, n_bytes
raw            their rows, as typed
unreadable     lines that do not fit the declared columns
rejected       rows that cleaning drops, with the reason
counts         raw and rejected rows per experiment, a row for each run
latest         current value of every experiment, store and week
results        decision record and report of every experiment
reports        one text file per experiment
=============  ==================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.operators.moments import arm_moments
from armstats.operators.summary import RESULT_COLUMNS, analysis_summary, report_column, with_catalog
from armstats.plans.outputs import add_latest, latest_values, write_reports
from armstats.sources.cleaning import clean_rows, reject_reason, rejected_rows
from armstats.sources.csv_files import load_campaign_csv, upload_files
from armstats.sources.versions import Versions

EXP = ["experiment_id"]


def refresh(spark: SparkSession, uploads: str, root: str, experiments: DataFrame) -> DataFrame:
    """Take up the new files in ``uploads`` and bring all tables under ``root`` up to date.

    A file counts as new if its name, time of change or size is.  Only
    experiments with new rows, and new ones in ``experiments``, are decided and
    reported again.  Returns :func:`decisions`.
    """
    store = Versions(spark, root)
    listed, known = upload_files(spark, uploads), store.read("files")
    files = store.write("files", listed if known is None else listed.join(known, listed.columns, "left_anti"))
    names = [row["file"] for row in spark.read.parquet(files).select("file").collect()]  # as many as the reader opens
    extended, replaced = {"files": [files]}, {}

    rows, unreadable = load_campaign_csv(spark, uploads, files=names)
    extended["raw"] = [store.write("raw", rows)]
    extended["unreadable"] = [store.write("unreadable", unreadable)]
    raw = spark.read.parquet(*extended["raw"])
    extended["rejected"] = [store.write("rejected", rejected_rows(raw))]
    rejected = reject_reason(F.col("promotion"), F.col("sales_in_thousands")).isNotNull()
    counts = raw.groupBy(*EXP).agg(F.count(F.lit(1)).alias("n_raw"), F.count_if(rejected).alias("n_rejected"))
    extended["counts"] = [store.write("counts", counts)]
    replaced["latest"] = add_latest(store, clean_rows(raw))

    changed = spark.read.parquet(*extended["counts"]).select(*EXP)
    decided = store.read("results")
    due = experiments.select(*EXP)
    if decided is not None:
        due = due.join(decided, EXP, "left_anti").unionByName(due.join(changed, EXP, "left_semi")).distinct()
    values = latest_values(spark, replaced["latest"]).join(due, EXP, "left_semi")
    records = with_catalog(due, analysis_summary(arm_moments(values, EXP), EXP), EXP)
    title = F.concat(F.lit("experiment "), F.col("experiment_id").cast("string"))
    fresh = store.write("results", records.select(*EXP, *RESULT_COLUMNS, report_column(title).alias("report")))
    fresh_results = spark.read.parquet(fresh)
    if not fresh_results.isEmpty():
        folder = store.new_folder("reports")
        write_reports(fresh_results.select(*EXP, "report"), folder)
        extended["reports"] = [folder]
    replaced["results"] = [fresh]
    if decided is not None:
        kept = decided.join(fresh_results, EXP, "left_anti")
        replaced["results"] = [store.write("results", kept.unionByName(fresh_results))]
    store.publish(replaced, extended)
    return decisions(spark, root, experiments)


def decisions(spark: SparkSession, root: str, experiments: DataFrame) -> DataFrame:
    """The current decision record of each of ``experiments``, with its numbers of raw and rejected rows."""
    store = Versions(spark, root)
    counts = store.read("counts").groupBy(*EXP).agg(F.sum("n_raw").alias("n_raw"), F.sum("n_rejected").alias("n_rejected"))
    found = experiments.select(*EXP).join(counts, EXP, "left").na.fill(0, ["n_raw", "n_rejected"])
    return found.join(store.read("results"), EXP, "left").select(*EXP, "n_raw", "n_rejected", *RESULT_COLUMNS)


def report_files(spark: SparkSession, root: str) -> DataFrame:
    """(experiment_id, path) of the current report of every experiment."""
    folders = Versions(spark, root).folders("reports")
    found = [spark.read.format("binaryFile").option("basePath", folder).load(folder).select(
        F.col("experiment_id").cast("long").alias("experiment_id"), F.struct(F.lit(run).alias("run"), "path").alias("newest"))
        for run, folder in enumerate(folders)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy(*EXP).agg(F.max("newest")["path"].alias("path"))
