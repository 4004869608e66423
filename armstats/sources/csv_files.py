"""CSV upload files: declared-schema reading with a quarantine for bad lines.

Nothing is inferred, and a value that does not fit never fails the job.  A line
with the wrong number of fields, or with a typed field that does not parse, is
set aside with its original text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armstats.sources.tables import CAMPAIGN_ROWS_SCHEMA

CORRUPT = "_corrupt_line"
# A null marker that never occurs in data, so an empty quoted field stays an
# empty string and only an empty unquoted field is null.
NULL_MARKER = "\u0000"

_FORMAT = {
    "escape": '"',  # a quote within a quoted field is doubled
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read(spark: SparkSession, path: str, fields: Sequence[T.StructField], multi_line: bool) -> DataFrame:
    """Columns ``fields``, the original text of lines that do not fit them, and the file each line came from."""
    # Always true.  A line is only checked for the columns that a query uses, and this uses all of them.
    checked = F.xxhash64(*[field.name for field in fields]).bitwiseAND(F.lit(0)) == 0
    return (
        spark.read.options(header=True, multiLine=multi_line, mode="PERMISSIVE", encoding="UTF-8", **_FORMAT)
        .option("columnPruning", False)
        .schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())]))
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .filter(checked)
    )


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header as all-text columns plus the original text of
    lines whose field count is wrong, and the file each line came from.

    Quoted fields may hold line breaks.  If none do, ``multi_line=False`` lets
    several tasks share a large file.
    """
    return _read(spark, path, [T.StructField(c, T.StringType()) for c in columns], multi_line)


def load_campaign_csv(spark: SparkSession, path: str, files: Sequence[str] | None = None,
                      multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Raw observation rows from weekly upload CSV files, and the quarantine.

    ``files`` names the files of ``path`` to read, as :func:`upload_files` lists
    them; others are not opened.  For ``multi_line`` see :func:`read_text_csv`.
    """
    fields = CAMPAIGN_ROWS_SCHEMA.fields
    lines = _read(spark, path, fields, multi_line)
    if files is not None:
        lines = lines.filter(F.col("_file").isin(list(files)))
    rows = lines.filter(F.col(CORRUPT).isNull()).select(*[f.name for f in fields])
    texts = ", ".join(f"{f.name} string" for f in fields) + f", {CORRUPT} string"
    as_texts = F.from_csv(F.col(CORRUPT), texts, {"mode": "PERMISSIVE", **_FORMAT})
    quarantine = lines.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("_file").alias("source_file"), F.col(CORRUPT).alias("raw_line"),
        F.when(as_texts[CORRUPT].isNull(), "bad_value").otherwise("field_count").alias("reason"))
    return rows, quarantine


def upload_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, changed_at, n_bytes) of every file in ``path``; their contents are not read."""
    return spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("modificationTime").alias("changed_at"), F.col("length").alias("n_bytes"))
