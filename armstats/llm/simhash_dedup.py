"""Near-duplicate texts by SimHash fingerprints and an index of their bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most ``b``
bits differ in at most ``b`` bytes, so of the eight positional bytes they share
at least ``8 - b``: the guaranteed minimum of the count filter.  Posting lists
of single bytes would each hold a 256th of the corpus, and tallying them pair by
pair would be quadratic.  The index therefore has a posting for every set of
``8 - b`` positional bytes: a pair meets in a list exactly when its tally
reaches the minimum.  Members of a list can only differ in the other ``b``
bytes, so a list never holds more than ``256 ** b`` fingerprints, however many
copies the corpus has.  Pairs that meet are verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.llm.components import connected_components
from armstats.llm.texts import column_bytes, words
from armstats.sources.sinks import fresh_path, write_parquet

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the XXH64 of word shingles: a bit is 1 if set in over half of them."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 64):  # 255 bits fit the sums of one byte
        bits = np.unpackbits(hashes[at:at + 255 * 64].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for part in range(0, len(bits), 255):
            ones += bits[part:part + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, fingerprint as a signed long) of every text; an empty or null text has fingerprint 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle) for text in column_bytes(batch.column(1))], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view("<i8"))],
                                             ["id", "text_hash", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), _text_hash(text_col)
                       ).mapInArrow(hashed, "id long, text_hash long, fingerprint long")


def _text_hash(text_col: str) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(F.col(text_col).cast("string")).alias("text_hash")


def _stars(found: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join the fingerprints of one posting list just as all their links within ``max_bits`` would."""
    found = found.view(np.uint64)  # bits of negative numbers are not counted as they are
    members, centres, left = [], [], np.arange(len(found))
    while len(left) > 1:
        centre, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for one in frontier:
                near |= np.bitwise_count(found[left] ^ found[one]) <= max_bits
            frontier, left = left[near], left[~near]
            members.append(ids[frontier])
            centres.append(np.full(len(frontier), ids[centre]))
    return members, centres


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has one id per fingerprint.  Not every such pair is returned,
    but enough of them to connect all that are linked, directly or by others.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: the posting lists are bounded by 256 ** max_bits")
    masks = [sum(0xFF << 8 * position for position in kept) for kept in combinations(range(8), 8 - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = distinct.select(
        "id", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("set", "shared"),
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, dtype=np.int64)] * 4
        for batch in chain(batches, [None]):  # None: the end
            if batch is not None:
                rest = [np.concatenate((old, batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)))
                        for i, old in enumerate(rest)]
            ids, found, sets, shared = rest
            starts = np.flatnonzero(np.r_[True, (sets[1:] != sets[:-1]) | (shared[1:] != shared[:-1])]) if len(ids) else []
            bounds = np.r_[starts, len(ids)] if len(ids) else np.zeros(1, dtype=np.int64)
            if batch is not None:  # the last list may go on in the next batch
                bounds = bounds[:-1]
            members, centres = [], []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                a, b = bounds[k], bounds[k + 1]
                more, to = _stars(found[a:b], ids[a:b], max_bits)
                members += more
                centres += to
            rest = [column[bounds[-1]:] for column in rest] if len(ids) else rest
            if members:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(members)), pa.array(np.concatenate(centres))],
                                                 ["a", "b"])

    return postings.repartition("set", "shared").sortWithinPartitions("set", "shared").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and are linked like any other.  Equal texts are
    one entry of the index, whatever their number.  Rows without an id get their
    group's component.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    found = write_parquet(fingerprints(docs, shingle, id_col, text_col), fresh_path(spark, "fingerprints"))
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("id"))
    smallest = connected_components(near_links(distinct.filter("id is not null"), max_bits), "a", "b")
    classes = distinct.join(smallest, distinct["id"] == smallest["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near-duplicates, with all columns of ``docs``.

    Texts are grouped as in :func:`near_duplicates`, but different texts that
    share an id are told apart.  Rows that are equal in id and text are one
    document.  Rows without an id are not compared: of those, one of each text stays.
    """
    named = docs.filter(F.col(id_col).isNotNull())
    found = write_parquet(fingerprints(named, shingle, id_col, text_col), fresh_path(docs.sparkSession, "fingerprints"))
    classes = found.groupBy("fingerprint").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    links = near_links(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
    joined = classes.join(connected_components(links, "a", "b"), F.col("fingerprint") == F.col("node"), "left")
    first = joined.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select(
        F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_text_hash"))
    kept = named.join(first, (F.col(id_col) == F.col("_id")) & (_text_hash(text_col) == F.col("_text_hash")), "left_semi")
    kept = kept.withColumn("_text_hash", _text_hash(text_col)).dropDuplicates([id_col, "_text_hash"]).select(*docs.columns)
    return kept.unionByName(docs.filter(F.col(id_col).isNull()).dropDuplicates([text_col]))
