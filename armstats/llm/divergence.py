"""How far the word use of groups of documents differs, for all pairs of groups.

Every group has a profile: the rate of each term.  The divergence of two groups is
the sum of the differences of their rates over all terms.  The work is a cube of
groups by groups by terms.  It is cut into cells, each with a block of groups, a
second block of groups and a block of terms.  Profiles are cut into slices by the
same blocks, and each slice is copied to the cells that need it.  A task computes
the divergences of a cell's pairs over the cell's terms; their sums along the term
axis are the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armstats.sources.sinks import fresh_path, write_parquet

CELL = ["field", "left", "right", "terms"]
TEXTS = 1000  # counted together, which bounds memory
ONE = 1_000_000_000  # rates are whole billionths
PRIOR = 5  # added to every count
# Terms are runs of ASCII letters and of all characters beyond ASCII; other bytes part them.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct terms, number of each used term in them, number of the text that uses it)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    plain = LETTERS[np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]]
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(plain))
    split = pc.ascii_split_whitespace(texts)
    found, owners = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(found, "")
    coded = found.filter(filled).dictionary_encode()
    return coded.dictionary.cast(pa.string()), coded.indices, owners.filter(filled)


def count_terms(docs: DataFrame) -> DataFrame:
    """(field, name, term, uses, documents) from ``docs`` (field, name, text); ``documents`` counts those that have the term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                terms, codes, owners = _terms(part["text"])
                in_text = pa.table([owners, codes], ["text", "term"]).group_by(["text", "term"], use_threads=False).aggregate([([], "count_all")])
                owners = in_text["text"]
                found = pa.table([part["field"].take(owners), part["name"].take(owners), in_text["term"], in_text["count_all"]],
                                 ["field", "name", "term", "uses"])
                found = found.group_by(["field", "name", "term"], use_threads=False).aggregate([("uses", "sum"), ("uses", "count")])
                found = found.select(["field", "name", "term", "uses_sum", "uses_count"]).set_column(2, "term", terms.take(found["term"]))
                yield from found.rename_columns(["field", "name", "term", "uses", "documents"]).to_batches()

    found = docs.mapInArrow(count, "field string, name string, term string, uses long, documents long")
    return found.groupBy("field", "name", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _rate(uses: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths that ``uses`` + 5 are of all uses, each of the terms counting 5 more; exact at any size."""
    count = (uses + PRIOR).cast("decimal(19,0)") * F.lit(ONE).cast("decimal(10,0)")
    return 1 + F.call_function("div", count, (total + PRIOR * terms).cast("decimal(19,0)"))


class Profiles:
    """Rates of terms in the groups of a field, for comparing them.

    A group is a pair of ``field`` and ``name``, for example a language and a
    source; only groups of the same field are compared.  Nulls in these columns
    and in the text count as empty text.  A field keeps the terms that at least
    ``min_documents`` of its documents have.  Groups without any of them take part.
    """

    def __init__(self, docs: DataFrame, field: str, name: str, text: str = "text", min_documents: int = 30):
        spark = docs.sparkSession
        docs = docs.select(*[F.coalesce(F.col(column), F.lit("")).alias(new)
                             for column, new in ((field, "field"), (name, "name"), (text, "text"))])
        counts = write_parquet(count_terms(docs), fresh_path(spark, "terms"))
        kept = counts.groupBy("field", "term").agg(F.sum("uses").alias("field_uses"), F.sum("documents").alias("documents"))
        kept = write_parquet(kept.filter(F.col("documents") >= min_documents).drop("documents"), fresh_path(spark, "terms"))
        used = write_parquet(counts.drop("documents").join(kept, ["field", "term"]), fresh_path(spark, "terms"))
        fields = kept.groupBy("field").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("field_uses").alias("field_total"))
        totals = used.groupBy("field", "name").agg(F.sum("uses").alias("total"))
        groups = docs.select("field", "name").distinct().join(totals, ["field", "name"], "left").join(fields, "field", "left")
        groups = groups.na.fill(0, ["total", "n_terms", "field_total"])
        base = F.when(F.col("n_terms") > 0, _rate(F.lit(0), F.col("total"), F.col("n_terms"))).otherwise(0)
        self.groups = write_parquet(groups.withColumn("base", base), fresh_path(spark, "groups"))
        rated = used.join(self.groups, ["field", "name"]).select(
            "field", "name", "term", _rate(F.col("uses"), F.col("total"), F.col("n_terms")).alias("rate"),
            _rate(F.col("field_uses"), F.col("field_total"), F.col("n_terms")).alias("field_rate"))
        self.rates = write_parquet(rated, fresh_path(spark, "rates"))

    def distinctive_terms(self, top: int = 50) -> DataFrame:
        """(field, name, item, value, rank): the terms that a group uses most beyond the rate of its whole field."""
        found = self.rates.filter("rate > field_rate").select(
            "field", "name", F.col("term").alias("item"), (F.col("rate") - F.col("field_rate")).alias("value"))
        return _ranked(found).filter(F.col("rank") <= top)

    def divergences(self, groups: int = 32, terms: int = 8192) -> DataFrame:
        """(field, name, item, value, rank): the divergence of each group from every other one of its field.

        A cell of the cube has about ``groups`` groups on either side and ``terms`` terms.
        """
        def blocks(count: str, size: int) -> Column:
            return F.greatest(F.lit(1), F.ceil(F.col(count) / size)).cast("int")

        def block(value: str, count: str) -> Column:
            return F.pmod(F.xxhash64(value), F.col(count)).cast("int")

        sizes = self.groups.groupBy("field").agg(F.count(F.lit(1)).alias("n_groups"), F.max("n_terms").alias("n_terms"))
        sizes = sizes.select("field", blocks("n_groups", groups).alias("group_blocks"), blocks("n_terms", terms).alias("term_blocks"))
        placed = self.groups.select("field", "name", "base").join(sizes, "field").withColumn("own", block("name", "group_blocks"))
        # A slice names all groups of its block, also those that have none of its terms.
        every = F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("terms")
        named = placed.select("field", "name", "own", "group_blocks", every, F.lit(None).cast("string").alias("term"), F.col("base").alias("rate"))
        filled = self.rates.drop("field_rate").join(placed, ["field", "name"]).select(
            "field", "name", "own", "group_blocks", block("term", "term_blocks").alias("terms"), "term", "rate")
        copied = named.unionByName(filled).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)))
        cells = copied.select("field", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "terms",
                              F.col("own") <= F.col("other"), "name", "term", "rate").toDF(*CELL, "is_left", "name", "term", "rate")
        found = cells.groupBy(*CELL).applyInPandas(
            _compare, "field string, name string, item string, value long, seen long, base_difference long")
        sums = found.groupBy("field", "name", "item").agg(
            F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("base_difference").alias("base_difference"))
        n_terms = self.groups.select("field", "name", "n_terms")
        # Terms that no group of a cell has differ by the rates of unused terms.
        whole = sums.join(n_terms, ["field", "name"]).withColumn(
            "value", F.col("value") + (F.col("n_terms") - F.col("seen")) * F.col("base_difference"))
        both = F.inline(F.array(F.struct("name", "item"), F.struct(F.col("item").alias("name"), F.col("name").alias("item"))))
        return _ranked(whole.select("field", both, "value"))


def _ranked(found: DataFrame) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("field", "name").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", place)


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the pairs of a cell's groups over the terms that any of them has."""
    same_block = cell["left"].iat[0] == cell["right"].iat[0]
    names = cell[cell["term"].isna()].sort_values("name", ignore_index=True)
    base = names["rate"].to_numpy()
    used = cell[cell["term"].notna()]
    column, terms = pd.factorize(used["term"])
    rates = np.repeat(base[:, None], len(terms), axis=1)
    rates[pd.Index(names["name"]).get_indexer(used["name"]), column] = used["rate"]
    found = []
    for row in range(len(names)):
        others = np.arange(row + 1, len(names))
        if not same_block:
            others = np.flatnonzero(~names["is_left"]) if names["is_left"][row] else others[:0]
        found.append(pd.DataFrame({
            "field": cell["field"].iat[0], "name": names["name"][row], "item": names["name"].to_numpy()[others],
            "value": np.abs(rates[others] - rates[row]).sum(axis=1), "seen": len(terms),
            "base_difference": np.abs(base[others] - base[row])}))
    return pd.concat(found, ignore_index=True)
