"""Corpus jobs: each applies one operator to its whole table.

``base`` is the folder that holds the tables ``documents``, ``pages``,
``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armstats.llm import quality
from armstats.llm.divergence import Profiles
from armstats.llm.language_model import score_texts
from armstats.llm.mixing import mix
from armstats.llm.packing import place_pieces, tokenized_pieces
from armstats.llm.sharding import hilbert_shards
from armstats.llm.simhash_dedup import near_duplicates
from armstats.llm.texts import default_vocabulary
from armstats.llm.vector_codes import VectorCodes
from armstats.llm.vector_dedup import near_duplicate_vectors
from armstats.llm.vector_search import nearest
from armstats.llm.web_archives import read_archives, write_archives
from armstats.sources.sinks import fresh_path, write_parquet
from armstats.sources.tables import read_table


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document, learning from the four fifths that the checksum of their id picks."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(read_table(spark, base, "documents"), learn=F.coalesce(remainder != 1, F.lit(True)))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Sampling rate and number of copies of every document, so that small sources, languages and topics gain weight."""
    return mix(read_table(spark, base, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "sampling_rate", "copies")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    path = write_archives(read_table(spark, base, "pages"), fresh_path(spark, "archives"), "2025-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents into 24 shards that language, source and length filters can skip."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, base, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(rows, ["lang", "source", "size"], 24, tie_break=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.filter("quality = 1 and toxic = 0").select("doc_id")


def toxic_words(docs: DataFrame, labels: DataFrame) -> frozenset[bytes]:
    """Words that mark documents labelled as toxic."""
    return quality.unwanted_words(docs, *[labels.filter(F.col("toxic") == k).select("doc_id") for k in (1, 0)])


def quality_selection(spark: SparkSession, base: str) -> DataFrame:
    """Importance weight of every document and whether it is kept: those like the ones labelled as good, without toxic words."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = quality.fit(docs, good_documents(labels))
    return quality.resample(docs, model, unwanted=toxic_words(docs, labels))[0]


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = tokenized_pieces(read_table(spark, base, "documents"), 2048, default_vocabulary())
    return place_pieces(pieces.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, base, "documents"), shingle=3, max_bits=2)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of near-duplicates of every vector."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"), threshold=0.9)


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """A code of four bytes for every vector, its error, and the summed error of its label."""
    model = VectorCodes(read_table(spark, base, "embeddings"), columns=("label",))
    found = write_parquet(model.codes(), fresh_path(spark, "codes"))
    totals = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(model.digest()).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the word use of each source differs from the others of its language, and by which words."""
    profiles = Profiles(read_table(spark, base, "documents"), "lang", "source")
    parts = [found.select(F.col("field").alias("lang"), F.col("name").alias("source"), F.lit(part).alias("part"), "item", "value", "rank")
             for part, found in (("pair", profiles.divergences()), ("term", profiles.distinctive_terms()))]
    return parts[0].unionByName(parts[1])
