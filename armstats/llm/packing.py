"""Packing of documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths, whose size is bounded by the sequence
length, is optimised.  A configuration is a set of lengths that fit one
sequence.  The configuration linear program (cover every length as often as it
occurs with the fewest configurations) is solved by multiplicative weights:
each step prices the lengths, a knapsack dynamic program finds the
configurations worth most at these prices, and lengths covered faster than the
others become cheaper.  The fractional solution is rounded to whole sequences,
and what is left is packed best fit, longest first.  Pieces then find their
place by their rank in the order of lengths.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armstats.llm.ordering import in_order
from armstats.llm.texts import WordTokenizer, default_vocabulary
from armstats.sources.sinks import fresh_path

Plan = list[tuple[tuple[int, ...], int]]  # (lengths in a sequence, number of such sequences)


def _knapsack(price: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every space up to the capacity: the most that fits it is worth, a length
    to put in, and the smallest space that is worth as much.  ``price[0]`` is unused."""
    spaces = len(price)
    worth, put, least = np.zeros(spaces), np.zeros(spaces, dtype=np.int64), np.zeros(spaces, dtype=np.int64)
    for space in range(1, spaces):
        totals = price[1:space + 1] + worth[space - 1::-1]
        best = int(totals.argmax())
        if totals[best] > worth[space - 1] + 1e-12:
            worth[space], put[space], least[space] = totals[best], best + 1, space
        else:
            worth[space], least[space] = worth[space - 1], least[space - 1]
    return worth, put, least


def fractional_configurations(need: np.ndarray, steps: int = 100, slack: float = 0.01, rate: float = 0.2
                              ) -> Counter[tuple[int, ...]]:
    """How often to use each configuration so that typical lengths are covered ``need`` times.

    ``need[l]`` counts the pieces of length l.  Each step uses, for every length,
    the best configuration with it, if its worth is within ``slack`` of the best.
    """
    capacity, lengths = len(need) - 1, np.flatnonzero(need)
    covered, used, share = np.zeros(len(need)), Counter(), np.zeros(len(lengths))
    if not len(lengths):
        return used
    for _ in range(steps):
        price = np.full(len(need), -np.inf)
        price[lengths] = lengths / capacity * np.exp(-rate * (share - share.min()))
        worth, put, least = _knapsack(price)
        chosen = lengths[price[lengths] + worth[capacity - lengths] >= (1 - slack) * worth[capacity]]
        mass, space = need[chosen].astype(float), least[capacity - chosen]
        held, step = [[length] for length in chosen.tolist()], np.zeros(len(need))
        step[chosen] = mass
        while len(open_ := np.flatnonzero(space)):
            more = put[space[open_]]
            np.add.at(step, more, mass[open_])
            for k, length in zip(open_.tolist(), more.tolist()):
                held[k].append(length)
            space[open_] = least[space[open_] - more]
        size = 1 / (step[lengths] / need[lengths]).max()  # no length is covered more than once in a step
        covered += step * size
        share = covered[lengths] / need[lengths]
        for configuration, amount in zip(held, (mass * size).tolist()):
            used[tuple(sorted(configuration, reverse=True))] += amount
    scale = 1 / np.median(share)
    return Counter({configuration: amount * scale for configuration, amount in used.items()})


def _best_fit(left: np.ndarray) -> Plan:
    """Put the longest pieces first, each where it leaves the least space."""
    capacity = len(left) - 1
    spaces: list[int] = []  # the free spaces that occur, in order
    open_: dict[int, Counter[tuple[int, ...]]] = {}

    def add(configuration: tuple[int, ...], n: int) -> None:
        free = capacity - sum(configuration)
        if free not in open_:
            insort(spaces, free)
            open_[free] = Counter()
        open_[free][configuration] += n

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                free = spaces[at]
                configuration, found = open_[free].popitem()
                moved = min(n, found)
                if found > moved:
                    open_[free][configuration] = found - moved
                if not open_[free]:
                    del open_[free], spaces[at]
                add((*configuration, length), moved)
                n -= moved
            else:
                each = min(capacity // length, n)
                add((length,) * each, n // each)
                n %= each
    return [pair for found in open_.values() for pair in found.items()]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Configurations that hold every length exactly as often as ``counts`` says."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: Plan = []
    if left[capacity]:
        plan.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    for configuration, amount in fractional_configurations(left).most_common():
        held = Counter(configuration)
        n = min(int(np.ceil(amount)), *[int(left[length]) // times for length, times in held.items()])
        if n:
            plan.append((configuration, n))
            for length, times in held.items():
                left[length] -= n * times
    return plan + _best_fit(left)


def _places(plan: Plan) -> np.ndarray:
    """Rows (first rank, sequences, first sequence, offset, length), by rank, when pieces are ranked by length."""
    rows, sequence = [], 0
    for configuration, n in plan:
        offset = 0
        for length, times in sorted(Counter(configuration).items()):
            rows.append((length, n * times, n, sequence, offset))
            offset += length * times
        sequence += n
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return np.stack([np.cumsum(table[:, 1]) - table[:, 1], table[:, 2], table[:, 3], table[:, 4], table[:, 0]])


def tokenized_pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) of every document, whose ids end with ``end_id``.

    ``ids`` are little-endian unsigned 32-bit numbers.  Only documents longer than
    ``capacity`` are cut.  A null or empty text has the end alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in batches:
            rows, size = [], 0
            for doc, ids in enumerate(tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc, piece, start, len(own), own.tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield made(batch, rows)
                    rows, size = [], 0
            if rows:
                yield made(batch, rows)

    def made(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        doc, piece, start, length, ids = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that sequences hold at most ``capacity`` tokens without gaps.

    ``pieces`` have a ``length`` from 1 to ``capacity``; all other columns are
    carried along.  Only lengths and row numbers are sorted.
    """
    columns = pieces.columns
    path = fresh_path(pieces.sparkSession, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    written = pieces.sparkSession.read.parquet(path)
    ranked, _ = in_order(written.select("_row", "length"), [F.col("length"), F.col("_row")], "_rank")
    counts = {row["length"]: row["count"] for row in written.groupBy("length").count().collect()}  # capacity rows at most
    first, sequences, sequence, offset, length = _places(plan_sequences(counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy(zero_copy_only=False)
        at = np.searchsorted(first, rank, side="right") - 1
        turn = rank - first[at]
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + turn % sequences[at]), pa.array(offset[at] + turn // sequences[at] * length[at])],
            ["sequence_id", "offset"])

    places = ranked.select("_row", placed("_rank").alias("_place"))
    return written.join(places, "_row").select(*columns, "_place.sequence_id", "_place.offset")


def pack(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids, sequence_id, offset) for each piece of every document.

    ``vocabulary`` is a tokenizer file, by default the word-end BPE in the folder
    that TOKENIZER_DIR names.  Repeated rows are packed as often as they occur;
    other columns are ignored.
    """
    pieces = tokenized_pieces(docs, capacity, vocabulary or default_vocabulary(), end_id, id_col, text_col)
    return place_pieces(pieces.withColumnRenamed("id", id_col), capacity)
