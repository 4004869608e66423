"""Mixing of sources, languages and topics to target weights.

The tokens of every combination of categories are counted once.  Iterative
proportional fitting rakes that table until its margins match the target shares,
without repeating the tokens of a cell too often.  The ratio of raked to actual
tokens is the sampling rate of the cell's documents: the expected number of
copies of each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.llm.texts import coded_words, slices
from armstats.sources.sinks import fresh_path, remove_written, write_parquet

OTHER = "(other)"


def _profiles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of words, hashed word frequencies as a unit vector) of each text."""
    distinct, codes, bounds = coded_words(texts, lower=True)
    digests = map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_pylist())
    slots = np.fromiter((digest % width for digest in digests), np.int64, len(distinct))[codes]
    sizes = np.diff(bounds)
    counts = np.bincount(np.repeat(np.arange(len(texts)) * width, sizes) + slots, minlength=len(texts) * width)
    profiles = np.sqrt(counts.reshape(len(texts), width))
    return sizes, profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class TopicModel:
    """Topics as centres of hashed word frequencies."""

    centres: np.ndarray

    def describe(self, text: Column) -> Column:
        """struct(tokens, topic): the number of words and the nearest centre."""
        centres = self.centres

        @F.arrow_udf("tokens long, topic int")
        def described(texts: pa.Array) -> pa.Array:
            tokens, topics = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in slices(texts):
                sizes, profiles = _profiles(part, centres.shape[1])
                tokens.append(sizes)
                topics.append(((centres ** 2).sum(axis=1) - 2 * profiles @ centres.T).argmin(axis=1))
            return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens), pa.int64()),
                                               pa.array(np.concatenate(topics), pa.int32())], ["tokens", "topic"])

        return described(text.cast("string"))


def fit_topics(docs: DataFrame, topics: int = 8, text_col: str = "text", width: int = 64, seed: int = 1) -> TopicModel:
    """Find topics by k-means over all texts."""
    @F.arrow_udf("array<float>")
    def profile(texts: pa.Array) -> pa.Array:
        parts = [_profiles(part, width)[1].astype(np.float32).ravel() for part in slices(texts)]
        values = np.concatenate([np.empty(0, np.float32), *parts])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), pa.array(values))

    found = write_parquet(docs.select(profile(F.col(text_col).cast("string")).alias("profile")),
                          fresh_path(docs.sparkSession, "profiles"))
    if found.isEmpty():
        return TopicModel(np.zeros((1, width)))
    means = KMeans(k=topics, featuresCol="features", maxIter=5, initMode="random", seed=seed).fit(
        found.select(array_to_vector(F.col("profile").cast("array<double>")).alias("features")))
    return TopicModel(np.array(means.clusterCenters()))


def rake(tokens: np.ndarray, targets: Sequence[np.ndarray], total: float, places: Sequence[np.ndarray] | None = None,
         rounds: int = 500, tolerance: float = 1e-6, repeats: float = 1.0) -> np.ndarray:
    """Weights of the cells whose margins have the target shares of ``total``.

    ``places`` has the category number of every cell for each dimension; by
    default it is the cell's index in ``tokens``.  No cell gets more than its
    ``tokens`` times ``repeats``; where that makes the targets impossible, the last dimension is
    met as far as its cells allow.
    """
    places = np.indices(tokens.shape) if places is None else places
    weights = tokens * (total / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = weights
        for place, target in zip(places, targets):
            margin = np.bincount(place.ravel(), weights.ravel(), len(target))
            factor = np.divide(target * total, margin, out=np.ones(len(margin)), where=margin > 0)
            weights = np.minimum(weights * factor[place], repeats * tokens)
        if np.abs(weights - before).sum() <= tolerance * total:
            break
    return weights


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], total: float, rounds: int = 500,
               tolerance: float = 1e-6, repeats: float = 1.0) -> DataFrame:
    """``cells`` with ``weight``, as :func:`rake` gives it, for any number of cells and categories.

    ``targets`` has (category, share) for each column of categories.  Each step
    writes the weights and removes those of the step before.
    """
    spark = cells.sparkSession
    actual = cells.agg(F.sum("tokens")).first()[0] or 0
    weights, path = cells.withColumn("weight", F.col("tokens") * (total / max(actual, 1))), None
    for _ in range(rounds):
        weights = weights.withColumn("_before", F.col("weight"))
        for key, target in targets.items():
            margins = weights.groupBy(key).agg(F.sum("weight").alias("_margin")).join(target.toDF(key, "_share"), key)
            factors = margins.select(key, F.when(F.col("_margin") > 0, F.col("_share") * total / F.col("_margin"))
                                     .otherwise(1.0).alias("_factor"))
            raked = weights.join(factors, key).withColumn("weight", F.least(F.col("weight") * F.col("_factor"), repeats * F.col("tokens")))
            earlier, path = path, fresh_path(spark, "weights")
            weights = write_parquet(raked.drop("_factor"), path)
            if earlier:
                remove_written(spark, earlier)
        change = weights.agg(F.sum(F.abs(F.col("weight") - F.col("_before")))).first()[0] or 0
        weights = weights.drop("_before")
        if change <= tolerance * total:
            break
    return weights


def sampling_rates(counted: DataFrame, dimensions: Sequence[str], keep: float, temperature: float = 0.7,
                   targets: Mapping[str, Mapping[object, float]] | None = None, in_memory: int = 200_000,
                   repeats: float = 1.0) -> DataFrame:
    """(one column for each dimension, rate): the expected copies of the documents of each cell, at most ``repeats``.

    ``counted`` has the dimensions and ``tokens``.  ``keep`` is the share of all
    tokens to keep.  ``targets`` states the share of each category by dimension,
    where "(other)" stands for all categories that are not named; a dimension
    without targets gets its actual shares to the power ``temperature``, which
    lifts small categories.  Null counts as "(other)".  Up to ``in_memory``
    cells are weighed in memory, and more as a table, with the same result.
    """
    spark = counted.sparkSession
    names, groups = [f"d{k}" for k in range(len(dimensions))], [f"g{k}" for k in range(len(dimensions))]
    stated = [{str(value): float(share) for value, share in (targets or {}).get(name, {}).items()} for name in dimensions]
    cells = counted.groupBy(*[category(F.col(name)).alias(key) for name, key in zip(dimensions, names)]).agg(
        F.sum("tokens").cast("double").alias("tokens"))
    cells = write_parquet(cells.select("*", *[
        (F.when(F.col(key).isin(list(wanted)), F.col(key)).otherwise(OTHER) if wanted else F.col(key)).alias(group)
        for key, group, wanted in zip(names, groups, stated)]), fresh_path(spark, "cells"))
    n, total = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(keep).alias("rate")
    if n > in_memory:
        shares = {}
        for group, wanted in zip(groups, stated):
            margin = cells.groupBy(group).agg(F.sum("tokens").alias("tokens"))
            if wanted:
                known = spark.createDataFrame([*({OTHER: 0.0} | wanted).items()], f"{group} string, share double")
            else:
                known = margin.select(group, F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / total, F.lit(temperature)))
                                      .otherwise(0.0).alias("share"))
            whole = max(known.agg(F.sum("share")).first()[0], 1e-300)
            shares[group] = write_parquet(known.select(group, F.col("share") / whole), fresh_path(spark, "shares"))
        return rake_table(cells, shares, keep * total, repeats=repeats).select(*names, rate)
    table = cells.toArrow()
    tokens, places, shares = table["tokens"].to_numpy(), [], []
    for group, wanted in zip(groups, stated):
        coded = pa.chunked_array(table[group].chunks, pa.string()).combine_chunks().dictionary_encode()
        places.append(coded.indices.to_numpy())
        actual = np.bincount(places[-1], tokens, len(coded.dictionary)) / max(total, 1)
        share = np.array([wanted.get(value, 0.0) for value in coded.dictionary.to_pylist()]) if wanted else (
            actual ** temperature * (actual > 0))
        shares.append(share / max(sum(wanted.values()) if wanted else share.sum(), 1e-300))
    weighed = table.select([*names, "tokens"]).append_column("weight", pa.array(rake(tokens, shares, keep * total, places, repeats=repeats)))
    return F.broadcast(spark.createDataFrame(weighed).select(*names, rate))


def category(column: Column) -> Column:
    """The category that a value counts as."""
    return F.coalesce(column.cast("string"), F.lit(OTHER))


def with_rates(rows: DataFrame, rates: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """``rows`` with ``sampling_rate``; ``dimensions`` gives each dimension's column, in the order of the rates."""
    keys = [f"_d{k}" for k in range(len(dimensions))]
    keyed = rows.withColumns({key: category(column) for key, column in zip(keys, dimensions.values())})
    return keyed.join(rates.toDF(*keys, "sampling_rate"), keys).drop(*keys)


def copies(rate: Column, seed: int, *keys: str) -> Column:
    """A whole number of copies that is ``rate`` on average: its integer part, and one more with the probability of
    the rest, decided by the key columns, so repeated runs agree."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix(docs: DataFrame, keep: float = 0.8, dimensions: Sequence[str] = ("source", "lang"), topics: int = 8,
        temperature: float = 0.7, targets: Mapping[str, Mapping[object, float]] | None = None, id_col: str = "doc_id",
        text_col: str = "text", seed: int = 1, repeats: float = 4.0) -> DataFrame:
    """``docs`` with ``tokens``, ``topic``, ``sampling_rate`` and ``copies``.

    Tokens are words.  Taken ``copies`` times each, at most ``repeats`` times, the
    rows make up about ``keep`` of all tokens, with the target shares in every
    dimension and in ``topic``; see :func:`sampling_rates`.  Null categories count as "(other)"; repeated rows
    share their fate.  Columns of ``docs`` with the names of the new ones are
    replaced.
    """
    docs = docs.drop("tokens", "topic", "sampling_rate", "copies")
    described = docs.withColumn("_about", fit_topics(docs, topics, text_col).describe(F.col(text_col)))
    about = {"tokens": F.col("_about.tokens"), "topic": F.col("_about.topic")}
    counted = described.select(*dimensions, *[column.alias(name) for name, column in about.items()])
    rates = sampling_rates(counted, [*dimensions, "topic"], keep, temperature, targets, repeats=repeats)
    rated = with_rates(described.withColumns(about).drop("_about"), rates,
                       {name: F.col(name) for name in [*dimensions, "topic"]})
    return rated.withColumn("copies", copies(F.col("sampling_rate"), seed, id_col, text_col))
