"""Winnowed fingerprints against a plain computation, and the successor of each row."""

import random

import xxhash
from pyspark.sql import functions as F

from armstats.llm.ordering import overlapping_slices
from armstats.llm.winnowing import PIECE, digest, hashes, likeness, positions, winnow, winnow_joined


def plain_marks(text, gram, window):
    """(position, hash) of the rightmost smallest run of every window."""
    data = (text or "").encode()
    runs = [xxhash.xxh64_intdigest(data[i:i + gram], 42) & 0xFFFFFFFF for i in range(max(1, len(data) - gram + 1))]
    runs = [run - (1 << 32) if run >> 31 else run for run in runs]
    found = []
    for start in range(max(1, len(runs) - window + 1)):
        part = runs[start:start + window]
        place = start + max(i for i, run in enumerate(part) if run == min(part))
        if (place, runs[place]) not in found[-1:]:
            found.append((place, runs[place]))
    return found


def marked(spark, texts, gram, window):
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumn("m", winnow(F.col("text"), gram, window))
    rows = rows.select("i", F.arrays_zip(positions(F.col("m")), hashes(F.col("m"))).alias("m")).orderBy("i").collect()
    return [[tuple(mark) for mark in row["m"]] for row in rows]


def test_marks_equal_a_plain_computation(spark, texts):
    odd = [*texts, "a" * 500, "ab" * 300, "é" * 40, "x" * (2 * PIECE + 40), "short"]
    for gram, window in ((16, 16), (5, 1), (3, 7)):
        assert marked(spark, odd, gram, window) == [plain_marks(text, gram, window) for text in odd]


def test_shared_passages_share_a_mark(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(31)  # 16 + 16 - 1 bytes
    found = marked(spark, [letters(rng.randrange(90)) + passage + letters(rng.randrange(90)) for _ in range(40)], 16, 16)
    first = {h for _, h in found[0]}
    assert all(first & {h for _, h in other} for other in found)


def test_joined_starts_have_the_marks_of_the_joined_text(spark, texts):
    rng = random.Random(4)
    odd = [text or "" for text in texts] + ["a" * 90, "ab" * 40, "é" * 40, "0123456789" * 5, "x", "yz" * 9]
    pairs = [(a, b, a[:rng.randrange(len(a) + 1)], b[:rng.randrange(len(b) + 1)]) for a, b in (rng.choices(odd, k=2) for _ in range(500))]
    pairs += [("one text", "another", "", ""), ("a" * 60, "", "a" * 31, ""), ("", "b" * 60, "", "b" * 31)]
    table = spark.createDataFrame(pairs, "a string, b string, left string, right string")
    for gram, window in ((16, 16), (4, 7)):
        made = winnow_joined(F.col("left"), winnow(F.col("a"), gram, window), F.col("right"), winnow(F.col("b"), gram, window), gram, window)
        wrong = table.filter(made != winnow(F.concat("left", "right"), gram, window))
        assert wrong.collect() == []


def test_likeness_and_digest(spark):
    pairs = spark.createDataFrame([("same words here", "same words here"), (None, ""), ("", "something else entirely"),
                                   ("a" * 100, "a" * 300), ("0123456789" * 9, "qwertzuiop" * 9)], "a string, b string")
    a, b = winnow(F.col("a")), winnow(F.col("b"))
    rows = pairs.select(likeness(a, b), digest(a) == digest(b)).collect()
    assert [tuple(row) for row in rows] == [(1.0, True), (1.0, True), (0.0, False), (1.0, False), (0.0, False)]


def successors(rows, ties=()):
    dealt, order, own = overlapping_slices(rows, "k", ties)
    return dealt.withColumn("next", F.lead("v").over(order)).filter(own).select("k", "v", "next")


def test_every_row_knows_its_successor(spark):
    keys = [*random.Random(1).sample(range(-10**17, 10**17), 700), None]
    rows = spark.createDataFrame([(k, f"v{k}", 0) for k in keys], "k long, v string, _slice int")
    found = {row["k"]: row["next"] for row in successors(rows).collect()}
    ordered = sorted(keys[:-1], reverse=True) + [None]
    assert found == {k: f"v{after}" for k, after in zip(ordered, ordered[1:] + ordered[:1])}


def test_successors_of_repeated_lone_and_missing_rows(spark):
    def found(rows):
        table = spark.createDataFrame(rows, "k long, v string")
        return sorted(map(tuple, successors(table, [F.col("v")]).collect()), key=str)

    assert found([]) == []
    assert found([(5, "a")]) == [(5, "a", "a")]
    assert found([(None, "a"), (None, "b")]) == [(None, "a", "b"), (None, "b", "a")]
    assert found([(1, "a"), (2, "c"), (2, "b"), (2, "b")]) == [(1, "a", "b"), (2, "b", "b"), (2, "b", "c"), (2, "c", "a")]
