"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by rounds of assigning parts to entries and moving the
entries to the mean of their parts, all in whole numbers.  Most distances are
never computed.  A few fixed pivots are chosen for each part, and every part's
distances to them are computed once and stored with it.  In each round the
entries are measured against the pivots too.  The difference of two distances to
the same pivot is a lower bound on the distance between part and entry, so the
entries are tried in the order of their bounds, until no bound can beat the best
distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from armstats.llm.tiles import usable
from armstats.sources.sinks import fresh_path, write_parquet

LIMIT = 1 << 24  # size of a scaled component, so that all sums fit 64 bits
ROWS = 2048  # vectors handled together, which bounds memory
ERROR = 1e-12  # relative rounding error allowed for in a bound


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the last axes of two arrays of whole numbers."""
    difference = left - right
    return np.einsum("...i,...i->...", difference, difference)


def _rows(column: pa.ListArray, height: int) -> np.ndarray:
    """The values of ``height`` equally long lists, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(height, -1)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of ``entries`` (entry, position) that lie far apart: each is the farthest from those before it."""
    chosen = entries[:1]
    while 0 < len(chosen) < min(count, len(entries)):
        nearest = _squares(entries[:, None], chosen).min(axis=1)
        chosen = np.concatenate((chosen, entries[[nearest.argmax()]]))
    return chosen


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray,
                    step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest entry of each part; equal distances go to the smaller number.

    ``to_pivots`` holds the squared distances of ``parts`` to ``pivots``.
    """
    own, others = np.sqrt(to_pivots.astype(float)), np.sqrt(_squares(entries[:, None], pivots).astype(float))
    bounds = np.zeros((len(parts), len(entries)))
    for pivot in range(len(pivots)):
        left, right = own[:, pivot, None], others[:, pivot]
        np.maximum(bounds, np.abs(left - right) - ERROR * (left + right), out=bounds)
    order = np.argsort(bounds, axis=1)
    bounds = np.take_along_axis(bounds, order, axis=1) ** 2 * (1 - ERROR)
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max)
    open_rows = np.arange(len(parts))
    for at in range(0, len(entries), step):
        open_rows = open_rows[bounds[open_rows, at] <= best[open_rows]]
        if not len(open_rows):
            break
        tried = order[open_rows, at:at + step]
        distance = _squares(parts[open_rows, None], entries[tried])
        least = distance.min(axis=1)
        first = np.where(distance == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[open_rows]) | ((least == best[open_rows]) & (first < number[open_rows]))
        best[open_rows[better]], number[open_rows[better]] = least[better], first[better]
    return number, best


class VectorCodes:
    """Codebooks for one table of vectors, and the codes that they give.

    Components x become floor(``scale`` * x), at most 2**24 in size; larger ones
    count as that.  Vectors are cut into ``parts`` equal parts.  Shorter vectors,
    and lengths that ``parts`` does not divide, are filled up with zeros.  Rows whose vector
    is null or has a null or non-finite component are left out.  The codebooks
    start as the parts of the ``entries`` rows with the smallest ids, ties by vector, and
    are moved ``rounds`` times.  An entry without parts stays where it is.

    ``columns`` of ``vectors`` are kept beside the codes.  The table is written
    once with whole numbers and distances to the pivots, and read in each round.
    """

    def __init__(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 columns: tuple[str, ...] = (), scale: int = 1024, parts: int = 4, entries: int = 256,
                 rounds: int = 4, pivots: int = 6):
        if not 0 < entries <= 256:
            raise ValueError("a code has one byte for each part, so there can be 1 to 256 entries")
        kept = vectors.filter(usable(vector_col))
        self.width = -(-(kept.agg(F.max(F.size(vector_col))).collect()[0][0] or 0) // parts)
        whole = F.transform(vector_col, lambda x: F.greatest(F.lit(-LIMIT), F.least(
            F.lit(LIMIT), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * scale))))).cast("int"))
        missing = F.array_repeat(F.lit(0), F.lit(self.width * parts) - F.size(vector_col))
        self.columns = [id_col, *columns]
        table = kept.select(*[F.col(name) for name in self.columns], F.concat(whole, missing).alias("_vector"))
        first = table.orderBy(F.col(id_col).asc_nulls_last(), "_vector").limit(entries).select("_vector").collect()
        first = np.array([row[0] for row in first], dtype=np.int64).reshape(len(first), parts, self.width)
        self.codebooks = np.ascontiguousarray(first.swapaxes(0, 1))  # part, entry, position
        self.pivots = np.stack([choose_pivots(book, pivots) for book in self.codebooks])
        self.table = write_parquet(self._measured(table), fresh_path(vectors.sparkSession, "parts"))
        for _ in range(rounds):
            self._move()

    def _measured(self, table: DataFrame) -> DataFrame:
        """``table`` with the squared distances of all parts to their pivots."""
        pivots, width = self.pivots, self.width

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = _rows(batch["_vector"], batch.num_rows).reshape(batch.num_rows, len(pivots), 1, width)
                found = _squares(parts, pivots).reshape(batch.num_rows, -1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "_to_pivots"])

        schema = StructType([*table.schema, StructField("_to_pivots", ArrayType(LongType()))])
        return table.mapInArrow(measure, schema)

    def _assigned(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of a batch with their parts, and the number and squared distance of each part's nearest entry."""
        for at in range(0, batch.num_rows, ROWS):
            piece = batch.slice(at, ROWS)
            parts = _rows(piece["_vector"], piece.num_rows).reshape(piece.num_rows, len(self.pivots), self.width)
            far = _rows(piece["_to_pivots"], piece.num_rows).reshape(piece.num_rows, len(self.pivots), -1)
            found = [nearest_entries(parts[:, k], far[:, k], book, self.pivots[k]) for k, book in enumerate(self.codebooks)]
            yield piece, parts, *(np.stack(one, axis=1) for one in zip(*found))

    def _move(self) -> None:
        """Move every entry to the mean of the parts that are nearest to it."""
        assigned, shape = self._without_table()._assigned, self.codebooks.shape

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(shape[:2], dtype=np.int64), np.zeros(shape, dtype=np.int64)
            for batch in batches:
                for _, parts, numbers, _ in assigned(batch):
                    part = np.broadcast_to(np.arange(shape[0]), numbers.shape)
                    np.add.at(count, (part, numbers), 1)
                    np.add.at(total, (part, numbers), parts)
            part, entry = count.nonzero()
            sums = total[part, entry]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * shape[2], pa.int32()), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), lists],
                                             ["part", "entry", "n", "sums"])

        found = self.table.select("_vector", "_to_pivots").mapInArrow(add_up, "part long, entry long, n long, sums array<bigint>")
        totals = found.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(self.width)]).alias("sums"))
        for row in totals.collect():  # one row for each entry
            self.codebooks[row["part"], row["entry"]] = [total // row["n"] for total in row["sums"]]

    def _without_table(self) -> VectorCodes:
        """A copy that tasks can take along."""
        copy = object.__new__(type(self))
        copy.width, copy.pivots, copy.codebooks = self.width, self.pivots, self.codebooks.copy()
        return copy

    def codes(self) -> DataFrame:
        """The id and kept columns of each row, its ``code`` (one byte for each part) and ``error``, its squared distance to what the code stands for."""
        assigned, names = self._without_table()._assigned, self.columns

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece, _, numbers, distances in assigned(batch):
                    code = pa.array([row.tobytes() for row in numbers.astype(np.uint8)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*[piece[name] for name in names], code, pa.array(distances.sum(axis=1))],
                                                     [*names, "code", "error"])

        schema = StructType([*self.table.select(*names).schema, StructField("code", BinaryType()), StructField("error", LongType())])
        return self.table.mapInArrow(encode, schema)

    def digest(self) -> str:
        """SHA-256 of all components of the codebooks in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()
