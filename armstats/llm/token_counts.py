"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into segments of a few hundred characters.  A
binary tree over the segments holds the characters and tokens below each node.
An edit finds its segments by the character sums, changes only those, and adds a
neighbour where the edit joined two words across a cut.  Only changed segments
are encoded again, and the sums above them updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from armstats.llm.texts import WordTokenizer, default_vocabulary, slices

SEGMENT = 512  # characters, up to the next white space
SPACE = re.compile("[\t-\r ]")
TREE = "struct<characters:array<int>,tokens:array<int>>"
EDITED = f"text string, tree {TREE}, encoded long"
SUMS = pa.list_(pa.int32())
EDITED_ARROW = pa.struct([("text", pa.string()), ("tree", pa.struct([("characters", SUMS), ("tokens", SUMS)])),
                          ("encoded", pa.int64())])


def segments(text: str) -> list[str]:
    """Pieces of at least ``SEGMENT`` characters, each but the first starting with white space."""
    cuts = [0]
    while (found := SPACE.search(text, cuts[-1] + SEGMENT)) is not None:
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class SumTree:
    """Sums over a row of numbers that change one at a time."""

    def __init__(self, values: list[int]):
        self.width = 1 << max(len(values) - 1, 0).bit_length()
        self.sums = [0] * self.width + values + [0] * (self.width - len(values))
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def put(self, leaf: int, value: int) -> None:
        node = leaf + self.width
        change = value - self.sums[node]
        while node:
            self.sums[node] += change
            node >>= 1

    def find(self, position: int) -> tuple[int, int]:
        """(leaf, sum of the leaves before it) of the leaf that holds ``position``, below the total."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if before + self.sums[node] <= position:
                before += self.sums[node]
                node += 1
        return node - self.width, before

    def leaves(self, n: int) -> list[int]:
        return self.sums[self.width:self.width + n]


def edit_segments(parts: list[str], lengths: SumTree, start: int, length: int, replacement: str) -> int:
    """Replace ``length`` characters from ``start`` on, and return the segment that changed.

    Segments emptied by the edit stay in place, without characters.
    """
    total = lengths.sums[1]
    start = min(max(start, 0), total)
    end = min(start + max(length, 0), total)
    if not total:
        first = last = before = 0
    else:
        first, before = lengths.find(min(start, total - 1))
        last = lengths.find(min(max(end - 1, start), total - 1))[0]
    joined = "".join(parts[first:last + 1])
    joined = joined[:start - before] + replacement + joined[end - before:]
    # The cut before this segment must stay at white space: else the word there goes on in the one before.
    while first and joined and not SPACE.match(joined):
        first -= 1
        joined = parts[first] + joined
    for k in range(first, last + 1):
        parts[k] = joined if k == first else ""
        lengths.put(k, len(parts[k]))
    return first


def _segment_tokens(tokenizer: WordTokenizer, parts: list[str]) -> list[int]:
    sizes, bounds = tokenizer.lengths(pa.array(parts, pa.string()))
    return np.diff(np.concatenate(([0], np.cumsum(sizes)))[bounds]).tolist()


def count_tree(text: Column, vocabulary: str | None = None) -> Column:
    """struct(characters, tokens) of the segments of each text; a null text has one empty segment."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf(TREE)
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(path)
        for texts in batches:
            sizes, characters, tokens = [0], [], []
            for some in slices(texts):
                split = [segments(one or "") for one in some.to_pylist()]
                flat = [part for parts in split for part in parts]
                sizes += map(len, split)
                characters += map(len, flat)
                tokens += _segment_tokens(tokenizer, flat)
            bounds = pa.array(np.cumsum(sizes), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))
                                              for values in (characters, tokens)], ["characters", "tokens"])

    return counted(text.cast("string"))


def edit_text(text: Column, tree: Column, edits: Column, vocabulary: str | None = None) -> Column:
    """struct(text, tree, encoded) after applying ``edits`` in turn.

    ``tree`` comes from :func:`count_tree` or an earlier edit of the same text.
    Edits are an array of struct(start, length, replacement): ``length``
    characters from ``start`` (from 0) on give way to the replacement.  Positions
    are those after the edits before; what lies outside the text is cut off, and
    null edits change nothing.  ``encoded`` counts the characters encoded again.
    """
    path = vocabulary or default_vocabulary()

    @F.arrow_udf(EDITED)
    def edited(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(path)
        for batch in batches:
            done = [_edited(tokenizer, *[column.to_pylist() for column in some]) for some in zip(*map(slices, batch))]
            yield pa.concat_arrays(done) if done else pa.array([], EDITED_ARROW)

    return edited(text.cast("string"), tree, edits)


def _edited(tokenizer: WordTokenizer, texts: list[str | None], trees: list[dict], changes: list[list[dict] | None]
            ) -> pa.Array:
    results, waiting = [], []
    for row, (text, tree, wanted) in enumerate(zip(texts, trees, changes)):
        cuts = np.cumsum([0, *tree["characters"]]).tolist()
        parts = [(text or "")[a:b] for a, b in zip(cuts, cuts[1:])]
        lengths, tokens = SumTree(tree["characters"]), SumTree(tree["tokens"])
        changed = {edit_segments(parts, lengths, one["start"], one["length"] or 0, one["replacement"] or "")
                   for one in wanted or [] if one is not None and one["start"] is not None}
        for leaf, part in enumerate(parts):
            if not part:
                tokens.put(leaf, 0)
        waiting += [(row, leaf, parts[leaf]) for leaf in sorted(changed) if parts[leaf]]
        results.append((parts, lengths, tokens))
    encoded = [0] * len(results)
    for (row, leaf, part), n in zip(waiting, _segment_tokens(tokenizer, [part for *_, part in waiting])):
        results[row][2].put(leaf, n)
        encoded[row] += len(part)
    trees = pa.StructArray.from_arrays(
        [pa.array([one[k].leaves(len(one[0])) for one in results], SUMS) for k in (1, 2)], ["characters", "tokens"])
    return pa.StructArray.from_arrays(
        [pa.array(["".join(parts) for parts, *_ in results], pa.string()), trees, pa.array(encoded, pa.int64())],
        ["text", "tree", "encoded"])


def total_tokens(tree: Column) -> Column:
    """Tokens of the whole text."""
    return F.aggregate(tree["tokens"], F.lit(0).cast("long"), lambda total, one: total + one)
