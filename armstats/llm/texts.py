"""Words and token ids of whole texts, shared by the text operators."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


SLICE = 1000  # texts handled together, which bounds memory


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of a bounded number."""
    for at in range(0, len(texts), SLICE):
        yield texts.slice(at, SLICE)


def column_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    for part in slices(texts):
        for text in part.cast(pa.binary()).to_pylist():
            yield text or b""


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and other letters kept."""
    return text.lower().split()


def coded_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, number of each word in them, bounds): text i has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    Words lie between ASCII white space; ``lower`` turns A-Z to lower case.
    Null counts as empty.
    """
    texts = texts.fill_null("")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    found = split.flatten()
    filled = pc.not_equal(found, "")
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    bounds = before[split.offsets.to_numpy()] if len(texts) else np.zeros(1, dtype=np.int64)
    encoded = found.filter(filled).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), bounds


class WordTokenizer:
    """Token ids by a vocabulary that ignores case and never joins text across white space.

    Words repeat far more often than texts do, so each distinct word of a slice
    is looked up once.  Most are letters and closing punctuation, which the
    vocabulary splits from letters anyway; the two parts are looked up on their
    own, and normalised and split further only if they are not plain letters.
    """

    MAX_PARTS = 300_000  # the known parts are dropped at this number, which bounds memory

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._parts: dict[str, list[int]] = {}
        self._last: dict[str, bool] = {}

    def _part(self, part: str) -> list[int]:
        found = self._parts.get(part)
        if found is None:
            pieces = [part]
            if not (part.isascii() and part.isalpha()):
                normal = self._tokenizer.normalizer.normalize_str(part)
                pieces = [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
            tokenize = self._tokenizer.model.tokenize
            found = self._parts[part] = [token.id for piece in pieces for token in tokenize(piece)]
        return found

    def _ends_as_letter(self, letter: str) -> bool:
        """False for letters such as \u0130 that normalising turns into a letter and a mark, which goes with the punctuation after it."""
        found = self._last.get(letter)
        if found is None:
            found = self._last[letter] = self._tokenizer.normalizer.normalize_str(letter)[-1:].isalpha()
        return found

    def _encoded(self, distinct: pa.Array) -> Iterator[list[int]]:
        for word in distinct.to_pylist():
            if len(self._parts) > self.MAX_PARTS:
                self._parts.clear()
            letters = word.rstrip(".,;:!?")
            if letters.isalpha() and len(letters) < len(word) and self._ends_as_letter(letters[-1]):
                yield self._part(letters) + self._part(word[len(letters):])
            else:
                yield self._part(word)

    def lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, bounds of the texts as in :func:`coded_words`)."""
        distinct, codes, bounds = coded_words(texts, lower=True)
        return np.fromiter(map(len, self._encoded(distinct)), np.int64, len(distinct))[codes], bounds

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers."""
        for part in slices(texts):
            distinct, codes, bounds = coded_words(part, lower=True)
            table, sizes = array("I"), np.zeros(len(distinct), dtype=np.int64)
            for k, ids in enumerate(self._encoded(distinct)):
                table.extend(ids)
                sizes[k] = len(ids)
            known = np.array(table, dtype="<u4")
            starts = np.cumsum(sizes) - sizes
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = codes[first:last]
                size = sizes[own]
                yield known[np.repeat(starts[own] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def default_vocabulary() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
