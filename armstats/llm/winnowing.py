"""Fingerprints of documents by winnowing.

Every run of ``gram`` bytes of a text has a hash.  Each window of ``window``
consecutive runs marks its smallest hash, the rightmost one among equals, so
neighbouring windows mostly mark the same run.  Two texts that share
``gram + window - 1`` bytes or more anywhere share a mark there.  The marks keep
their positions, which tell where texts match.

All of it is expressed with array functions of Spark SQL.  A text is handled in
pieces of a fixed number of windows, so that the memory for a long text is
little more than that of its marks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = (1 << 31) - 1
PIECE = 4096  # windows handled together, which bounds memory


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _smallest(hashes: Column, width: int, then: Callable[[Column], Column], reach: int = 1) -> Column:
    """``then`` applied to the smallest of each ``width`` neighbours in ``hashes``, which hold the smallest of ``reach``."""
    step = min(reach, width - reach)
    if not step:
        return then(hashes)
    wider = F.zip_with(hashes, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda own, later: F.least(own, later))
    return _bind(wider, lambda found: _smallest(found, width, then, reach + step))


def winnow(text: Column, gram: int = 16, window: int = 16) -> Column:
    """The marks of ``text`` as an array of longs, in the order of their positions.

    The upper half of a mark is its hash (:func:`hashes`), the lower half tells
    its position (:func:`positions`).  A text shorter than ``gram`` bytes has one
    run, the whole text; one with fewer runs than ``window`` has one window.
    Null counts as an empty text; ``text`` may be binary too.
    """
    data = F.coalesce(text.cast("binary"), F.lit(b""))

    def marks(data: Column) -> Column:
        runs = F.greatest(F.octet_length(data) - (gram - 1), F.lit(1))
        windows = F.greatest(runs - (window - 1), F.lit(1))

        def of_piece(start: Column) -> Column:
            def hashed(piece: Column) -> Column:
                own = F.sequence(F.lit(0), F.least(F.lit(PIECE + window - 1), runs - start) - 1)
                return F.transform(own, lambda i: F.shiftleft(F.xxhash64(F.substring(piece, i + 1, F.lit(gram))), 32)
                                   + (LAST - start - i))

            piece = F.substring(data, start + 1, F.lit(PIECE + window + gram - 2))
            found = _bind(_bind(piece, hashed), lambda one: _smallest(
                one, window, lambda least: F.slice(least, F.lit(1), F.least(F.lit(PIECE), windows - start))))
            return F.array_distinct(found)

        return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), windows - 1, F.lit(PIECE)), of_piece)))

    return _bind(data, marks)


def positions(marks: Column) -> Column:
    """Byte offsets of ``marks`` in their text, counted from 0."""
    return F.transform(marks, lambda mark: (LAST - mark.bitwiseAND(LAST)).cast("int"))


def hashes(marks: Column) -> Column:
    """Hashes of ``marks``, in the same order."""
    return F.transform(marks, lambda mark: F.shiftright(mark, 32).cast("int"))


def winnow_joined(left: Column, left_marks: Column, right: Column, right_marks: Column,
                  gram: int = 16, window: int = 16) -> Column:
    """The marks of ``left`` followed by ``right``, from the marks of two texts that start with them.

    These are the marks that :func:`winnow` gives, but only the windows across
    the seam are hashed.
    """
    reach = gram + window - 1  # bytes of a window

    def start(marks: Column, size: Column) -> Column:
        """Marks of the windows that lie within the first ``size`` bytes.

        A mark follows another when it enters the window with a smaller hash, or
        else when the other leaves it.
        """
        def first_window(mark: Column, before: Column) -> Column:
            entered, left = (LAST - one.bitwiseAND(LAST) for one in (mark, before))
            return F.when(before.isNull(), 0).when(mark < before, entered - (window - 1)).otherwise(left + 1)

        within = F.lit(LAST + reach) - size  # what a mark has below its hash if its run starts a whole window before the end
        return _bind(F.struct(marks.alias("marks"), within.alias("within")), lambda one: F.filter(
            one["marks"], lambda mark, i: (mark.bitwiseAND(LAST) >= one["within"])
            | (first_window(mark, F.get(one["marks"], i - 1)) + reach <= size)))

    def moved(marks: Column, distance: Column) -> Column:
        return F.transform(marks, lambda mark: mark - distance)

    def joined(part: Column) -> Column:
        cut = F.greatest(part["size"] - reach, F.lit(0))
        seam = F.concat(F.substring(part["left"], cut + 1, F.lit(reach)), F.substring(part["right"], F.lit(1), F.lit(reach)))
        return F.array_distinct(F.concat(start(left_marks, part["size"]), moved(winnow(seam, gram, window), cut),
                                         moved(start(right_marks, part["more"]), part["size"])))

    left, right = (F.coalesce(side.cast("binary"), F.lit(b"")) for side in (left, right))
    return _bind(F.struct(left.alias("left"), right.alias("right"), F.octet_length(left).alias("size"),
                          F.octet_length(right).alias("more")), joined)


def likeness(left: Column, right: Column) -> Column:
    """Share of the distinct hashes of two arrays of marks that both have: 0 for none, 1 for all."""
    def shared(sides: Column) -> Column:
        both = F.size(F.array_intersect(sides[0], sides[1]))
        return both / (F.size(sides[0]) + F.size(sides[1]) - both)

    return _bind(F.array(*[F.array_distinct(F.transform(marks, lambda mark: F.shiftright(mark, 32))) for marks in (left, right)]), shared)


def digest(marks: Column) -> Column:
    """32 hex digits that are equal for equal marks."""
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (F.xxhash64(marks), F.element_at(marks, -1))]))
