"""Scores of texts under a bigram model with deleted interpolation.

The probability of a token is a mix of maximum-likelihood estimates (bigram,
unigram, uniform).  The mixture weights depend on how often the context
occurred, in buckets of powers of two, and are learned by
expectation-maximisation on held-out counts: the corpus is dealt into blocks,
and each block's tokens are predicted from the counts of all other blocks.

Counts never gather in one place.  Each block sends its distinct n-grams to the
partitions that own them, which add up the counts and send each block its
totals back.  A frequent n-gram is one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.llm.texts import coded_words
from armstats.sources.sinks import fresh_path, write_parquet

MIN_BLOCKS = 10  # so that leaving one out leaves most of a small corpus
BLOCK_BYTES = 4 << 20
LEVELS = 256  # steps of a quarter of a power of two, from 2**-32 to 2**32


def _packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: bytes that are alike lie together and compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), 8).T.tobytes()


def _unpacked(data: pa.BinaryScalar, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(keys of all tokens, where each text starts): words in lower case, then an end for each text.

    Word keys are even numbers, the end is 0; bigram keys will be odd.
    """
    distinct, codes, bounds = coded_words(texts, lower=True)
    digest = xxhash.xxh3_64_intdigest
    keys = np.fromiter(map(digest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct)) << np.uint64(1)
    tokens = np.zeros(len(codes) + len(texts), dtype=np.uint64)
    starts = bounds[:-1] + np.arange(len(texts))
    tokens[np.arange(len(codes)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = keys[codes]
    return tokens, starts


def _counted(texts: pa.Array, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct n-gram keys in order, position of each unigram and then each bigram in them,
    their counts in the texts to ``learn`` from, where each text starts)."""
    tokens, starts = _tokens(texts)
    before = np.roll(tokens, 1)  # the context of a first word is an end
    pairs = (before ^ before >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + tokens
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    distinct, at = np.unique(np.concatenate((tokens, pairs)), return_inverse=True)
    known = np.repeat(learn, np.diff(np.append(starts, len(tokens))))
    return distinct, at, np.bincount(at, np.tile(known, 2), len(distinct)).astype(np.int64), starts


def _level(values: np.ndarray) -> np.ndarray:
    """0 for 0, else the nearest quarter of a power of two, from 1 to ``LEVELS``."""
    with np.errstate(divide="ignore"):
        return np.where(values > 0, np.clip(np.rint(4 * np.log2(values)) + LEVELS // 2, 1, LEVELS), 0).astype(np.int64)


def _value(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > 0, 2.0 ** ((levels - LEVELS // 2) / 4), 0)


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 + the power of two that its count reaches."""
    return np.frexp(context.astype(float))[1]


def mixture_weights(cells: np.ndarray, amounts: np.ndarray, tokens: int, vocabulary: int, rounds: int = 100) -> np.ndarray:
    """Weights of bigram, unigram and uniform estimates for each context bucket.

    A cell is (bucket, level of the bigram estimate, level of the unigram count).
    Each estimate starts with one token of its own, so none loses all weight.
    """
    bucket, pair, word = cells // (LEVELS + 1) ** 2, cells // (LEVELS + 1) % (LEVELS + 1), cells % (LEVELS + 1)
    estimates = np.stack([np.minimum(_value(pair), 1), _value(word) / max(tokens, 1),
                          np.full(len(cells), 1 / (vocabulary + 1))])
    weights = np.full((3, 66), 1 / 3)
    for _ in range(rounds):
        parts = weights[:, bucket] * estimates
        parts *= amounts / parts.sum(axis=0)
        weights = 1.0 + np.stack([np.bincount(bucket, part, 66) for part in parts])
        weights[0, 0] = 0  # an unseen context has no bigram estimate
        weights /= weights.sum(axis=0)
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The model learns from rows where ``learn`` is true and scores all; the others
    are ``held_out``.  Tokens are the words between ASCII white space with A-Z in
    lower case, then one end; a null text is empty.  ``n_known`` tokens occur in
    the learned texts.  ``base_score`` is the log10 probability under single-token
    counts plus a half, ``score`` that of the mixed model.  Repeated rows count
    as often as they occur; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(MIN_BLOCKS, -(-size // BLOCK_BYTES))
    n_owners = n_blocks // 2
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.substring("text", 1, 100)), F.lit(n_blocks)).cast("int"))

    def sent(texts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        distinct, _, counts, _ = _counted(_whole(texts["text"]), texts["learn"].to_numpy())
        owner = (distinct >> np.uint64(32)) * np.uint64(n_owners) >> np.uint64(32)
        cuts = np.searchsorted(owner, np.arange(n_owners + 1))
        full = [k for k in range(n_owners) if cuts[k] < cuts[k + 1]]
        parts = [slice(cuts[k], cuts[k + 1]) for k in full]
        return pa.table({
            "owner": pa.array(full, pa.int32()), "block": pa.array([texts["block"][0].as_py()] * len(full), pa.int32()),
            "keys": pa.array([_packed(np.diff(distinct[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
            "counts": pa.array([_packed(counts[part]) for part in parts], pa.binary())})

    def added(entries: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_unpacked(one, "<u8"), dtype=np.uint64) for one in entries["keys"]])
        counts = np.concatenate([_unpacked(one, "<i8") for one in entries["counts"]])
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        cuts = np.cumsum([0, *[len(one.as_buffer()) // 8 for one in entries["keys"]]])
        own = totals[at]
        words = int(np.count_nonzero(totals[distinct & np.uint64(1) == 0]))
        return pa.table({
            "block": entries["block"], "owner": entries["owner"],
            "totals": pa.array([_packed(own[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "words": pa.array([words] + [0] * (len(cuts) - 2), pa.int64())})  # told once for each owner

    def answered(texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts, totals = texts.combine_chunks(), totals.sort_by("owner")
        distinct, at, own, starts = _counted(_whole(texts["text"]), texts["learn"].to_numpy())
        found = np.concatenate([_unpacked(one, "<i8") for one in totals["totals"]])
        n = len(at) // 2
        word, pair = found[at[:n]], found[at[n:]]
        rest = found - own  # what all other blocks hold
        word_rest, pair_rest = rest[at[:n]], rest[at[n:]]
        context = np.roll(word_rest, 1)
        ends = np.append(starts[1:], n)
        known = np.repeat(texts["learn"].to_numpy(), ends - starts)
        cell = (_bucket(context) * (LEVELS + 1) + _level(pair_rest / np.maximum(context, 1))) * (LEVELS + 1) + _level(word_rest)
        cells, amounts = np.unique(cell[known], return_counts=True)
        m = len(starts)
        return pa.table({
            "id": pa.concat_arrays([_whole(texts["id"]), pa.nulls(1, texts["id"].type)]),
            "learn": pa.concat_arrays([_whole(texts["learn"]), pa.nulls(1, pa.bool_())]),
            "n_tokens": pa.array([*(ends - starts).tolist(), int(known.sum())], pa.int64()),
            "n_known": pa.array([*np.add.reduceat(word > 0, starts, dtype=np.int64).tolist(), sum(totals["words"].to_pylist())],
                                pa.int64()),
            "logs": pa.array([*np.add.reduceat(np.log10(word + 0.5), starts).tolist(), None], pa.float64()),
            "words": pa.array([_packed(word[a:b]) for a, b in zip(starts, ends)] + [None], pa.binary()),
            "pairs": pa.array([_packed(pair[a:b]) for a, b in zip(starts, ends)] + [None], pa.binary()),
            "cells": pa.array([None] * m + [cells], pa.list_(pa.int64())),
            "amounts": pa.array([None] * m + [amounts], pa.list_(pa.int64()))})

    kind = rows.schema["id"].dataType.simpleString()
    totals = (
        dealt.groupBy("block").applyInArrow(sent, "owner int, block int, keys binary, counts binary")
        .groupBy("owner").applyInArrow(added, "block int, owner int, totals binary, words long"))
    counted = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        answered, f"id {kind}, learn boolean, n_tokens long, n_known long, logs double, words binary, pairs binary, "
                  "cells array<long>, amounts array<long>")
    path = fresh_path(docs.sparkSession, "counts")
    counted.write.option("compression", "zstd").parquet(path)
    counted = docs.sparkSession.read.parquet(path)

    # One row per block has the held-out counts; their cells are as many for any corpus.
    blocks = counted.filter("cells is not null")
    n, vocabulary = blocks.agg(F.sum("n_tokens"), F.sum("n_known")).first()
    n, vocabulary = n or 0, vocabulary or 0
    held = blocks.select(F.explode(F.arrays_zip("cells", "amounts")).alias("one")).groupBy("one.cells").agg(
        F.sum("one.amounts").alias("amount")).toArrow()
    weights = mixture_weights(held["cells"].to_numpy(), held["amount"].to_numpy(), n, vocabulary)

    @F.arrow_udf("double")
    def mixed(words: pa.Array, pairs: pa.Array) -> pa.Array:
        scores = []
        for one, two in zip(words, pairs):
            word, pair = _unpacked(one, "<i8"), _unpacked(two, "<i8")
            context = np.roll(word, 1)  # the last token is an end, the context of the first
            share = weights[:, _bucket(context)]
            chance = share[0] * pair / np.maximum(context, 1) + share[1] * word / max(n, 1) + share[2] / (vocabulary + 1)
            scores.append(float(np.log10(chance).sum()))
        return pa.array(scores, pa.float64())

    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (vocabulary + 1)))
    return counted.filter("cells is null").select(
        F.col("id").alias(id_col), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), mixed("words", "pairs").alias("score"))


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
