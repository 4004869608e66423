"""Selection of documents that resemble a target, by importance resampling.

Two generative models of hashed byte n-grams are counted in one pass: one over
all texts and one over labelled texts of the wanted quality.  A text's weight is
the log ratio of its likelihoods under the two.  Adding Gumbel noise to the log
weights and keeping the k largest draws k documents without replacement, with
probabilities in proportion to the weights.

A few words hardly move the likelihood of a whole text.  Words that mark
unwanted documents, such as insults, are therefore found on their own, and one
of them is enough to reject a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.llm.ordering import in_order
from armstats.llm.texts import column_bytes, words
from armstats.sources.sinks import fresh_path, write_parquet

CHUNK = 1 << 20  # bytes of text hashed at once
PUNCTUATION = b".,;:!?\"'()[]{}"


def ngram_buckets(text: bytes, n: int, bits: int) -> Iterator[np.ndarray]:
    """Buckets (0 to 2**bits - 1) of all byte n-grams, in pieces; shorter texts have one, padded with zeros."""
    text = text.ljust(n, b"\0") if text else b""
    for at in range(0, len(text) - n + 1, CHUNK):
        data = np.frombuffer(text[at:at + CHUNK + n - 1], dtype=np.uint8).astype(np.uint32)
        size = len(data) - n + 1
        mixed = data[:size].copy()
        for k in range(1, n):
            mixed *= np.uint32(0x9E3779B1)
            mixed += data[k:size + k]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA77)
        yield mixed >> np.uint32(32 - bits)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each n-gram bucket."""

    ratios: np.ndarray
    n: int

    def weight(self, text: bytes) -> float:
        bits = len(self.ratios).bit_length() - 1
        return float(sum(self.ratios[found].sum(dtype=np.float64) for found in ngram_buckets(text, self.n, bits)))

    def weights(self, text: Column) -> Column:
        """Log importance weight of each text; 0 if it is null or empty."""
        model = self

        @F.arrow_udf("double")
        def weighed(texts: pa.Array) -> pa.Array:
            return pa.array([model.weight(one) for one in column_bytes(texts)], pa.float64())

        return weighed(text.cast("string"))


def _chosen(ids: DataFrame, most: int) -> frozenset:
    """At most ``most`` of the ids, chosen by hash."""
    known = ids.toDF("id").filter("id is not null").distinct()
    return frozenset(row[0] for row in known.orderBy(F.xxhash64("id"), "id").limit(most).collect())


def fit(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
        bits: int = 20, max_targets: int = 20_000) -> ImportanceModel:
    """Count both models over all of ``docs``.

    ``target_ids`` has one column of ids of wanted documents, of which at most
    ``max_targets``, chosen by hash, shape the target model; the raw model
    counts every text.  Without any target every weight is 0.
    """
    chosen = _chosen(target_ids, max_targets)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), dtype=np.int64)
        waiting: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])

        def add(row: int) -> None:
            if waiting[row]:
                counts[row] += np.bincount(np.concatenate(waiting[row]), minlength=counts.shape[1])
                waiting[row].clear()

        for batch in batches:
            size = 0
            for one, text in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1))):
                for found in ngram_buckets(text, n, bits):
                    waiting[0].append(found)
                    if one in chosen:
                        waiting[1].append(found)
                    size += len(found)
                if size > 4 * CHUNK:
                    add(0), add(1)
                    size = 0
        add(0), add(1)
        used = np.flatnonzero(counts[0])
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])],
                                             ["bucket", "raw", "target"])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(
        counted, "bucket long, raw long, target long")
    table = rows.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    counts = np.zeros((2, 1 << bits))  # as many numbers for any corpus
    for row, name in enumerate(("raw", "target")):
        counts[row][table["bucket"].to_numpy()] = table[name].to_numpy()
    raw, target = counts
    if not target.sum():
        return ImportanceModel(np.zeros(1 << bits, dtype=np.float32), n)
    # The raw model smooths the target's, so an n-gram that neither favours has a ratio near one.
    prior = (raw + 1) / (raw.sum() + len(raw))
    strength = len(raw)
    smoothed = (target + strength * prior) / (target.sum() + strength)
    return ImportanceModel(np.log(smoothed / prior).astype(np.float32), n)


def distinct_words(text: bytes) -> set[bytes]:
    """The words of a text without the punctuation around them."""
    return {word.strip(PUNCTUATION) for word in words(text)}


def unwanted_words(docs: DataFrame, unwanted_ids: DataFrame, other_ids: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", least_ratio: float = 3.0, max_labelled: int = 20_000) -> frozenset[bytes]:
    """Words that are far more frequent in unwanted documents than in others.

    Both tables have one column of ids of labelled documents, of which at most
    ``max_labelled`` each, chosen by hash, are counted.  A word counts once for
    each document.  The log ratio of its frequencies, less its standard error,
    must exceed ``least_ratio``, so that a few chance occurrences mark no word.
    """
    sides = [_chosen(ids, max_labelled) for ids in (unwanted_ids, other_ids)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[bytes], Counter[bytes]] = (Counter(), Counter())

        def made() -> Iterator[pa.RecordBatch]:
            for side, found in enumerate(counts):
                zeros, own = pa.array([0] * len(found), pa.int64()), pa.array(found.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), *((zeros, own) if side else (own, zeros))],
                                                 ["word", "unwanted", "other"])
                found.clear()

        for batch in batches:
            for one, text in zip(batch.column(0).to_pylist(), column_bytes(batch.column(1))):
                for found, ids in zip(counts, sides):
                    if one in ids:
                        found.update(distinct_words(text) | {b""})  # the empty word counts the documents
                if max(map(len, counts)) > 500_000:
                    yield from made()
        yield from made()

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(
        counted, "word binary, unwanted long, other long")
    table = write_parquet(rows.groupBy("word").agg(F.sum("unwanted").alias("unwanted"), F.sum("other").alias("other")),
                          fresh_path(docs.sparkSession, "words"))
    sizes = table.filter(F.length("word") == 0).first()
    if sizes is None:
        return frozenset()
    unwanted, other = F.col("unwanted") + 0.5, F.col("other") + 0.5
    ratio = F.log(unwanted / (sizes["unwanted"] + 1)) - F.log(other / (sizes["other"] + 1))
    marked = table.filter(ratio - F.sqrt(1 / unwanted + 1 / other) > least_ratio)
    return frozenset(bytes(row[0]) for row in marked.select("word").collect())


def has_word(text: Column, wanted: frozenset[bytes]) -> Column:
    """Whether a text has any of the words."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([not wanted.isdisjoint(distinct_words(one)) for one in column_bytes(texts)], pa.bool_())

    return found(text.cast("string")) if wanted else F.lit(False)


def gumbel(seed: int, *keys: str) -> Column:
    """Standard Gumbel noise that is a function of the key columns, so repeated runs agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def _kth_largest(scored: DataFrame, k: int) -> tuple[float, object] | None:
    """(noisy weight, id) of the last document kept; None if all or none are."""
    rows = scored.select("noisy_weight", "id")
    ordered, n = in_order(rows, [F.desc("noisy_weight"), F.asc_nulls_first("id")], "position")
    return None if not 0 < k < n else tuple(ordered.filter(F.col("position") == k - 1).select(*rows.columns).first())


def resample(docs: DataFrame, model: ImportanceModel, k: int | None = None, id_col: str = "doc_id",
             text_col: str = "text", seed: int = 1, unwanted: frozenset[bytes] = frozenset()) -> tuple[DataFrame, Column]:
    """(id, log_weight, noisy_weight, kept) of each document, and the condition that keeps rows of ``docs``.

    Documents with any of the ``unwanted`` words are never kept.  Of the others,
    ``k`` are; by default as many as the target model explains at least as well
    as the raw one.  Equal noisy weights are ordered by id; rows that are equal
    in both, such as repeated ones, share their fate.
    """
    weight, rejected = model.weights(F.col(text_col)), has_word(F.col(text_col), unwanted)
    scored = write_parquet(
        docs.select(F.col(id_col).alias("id"), weight.alias("log_weight"), rejected.alias("rejected"))
        .withColumn("noisy_weight", F.col("log_weight") + gumbel(seed, "id")),
        fresh_path(docs.sparkSession, "weights"))
    accepted = scored.filter("not rejected")
    if k is None:
        k = accepted.filter("log_weight >= 0").count()
    cut = _kth_largest(accepted, k)

    def kept(noisy: Column, identity: Column, rejected: Column) -> Column:
        if cut is None:
            return ~rejected & F.lit(k > 0)
        last = F.struct(F.lit(-cut[0]), F.lit(cut[1]).cast(docs.schema[id_col].dataType))
        return ~rejected & (F.struct(-noisy, identity) <= last)

    result = scored.select("id", "log_weight", "noisy_weight", kept(F.col("noisy_weight"), F.col("id"), F.col("rejected"))
                           .alias("kept")).withColumnRenamed("id", id_col)
    return result, kept(weight + gumbel(seed, id_col), F.col(id_col), rejected)
