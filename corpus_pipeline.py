"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.llm import quality
from armstats.llm.jobs import good_documents, toxic_words
from armstats.llm.mixing import mix
from armstats.llm.packing import pack
from armstats.llm.simhash_dedup import without_near_duplicates
from armstats.sources.sinks import fresh_path, write_parquet
from armstats.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good and have no toxic words."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality.fit(docs, good_documents(labels))
    return docs.filter(quality.resample(docs, model, unwanted=toxic_words(docs, labels))[1])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents, some of them several times, so that small sources, languages and topics gain weight."""
    taken = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("_taken")
    return mix(docs).select(*docs.columns, taken).drop("_taken")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and place all documents in training sequences of 2048 tokens."""
    return pack(docs, 2048)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), fresh_path(spark, name))
    return docs
