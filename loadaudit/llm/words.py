"""Words of many texts at once, as 64-bit hashes.

Tasks receive texts as Arrow batches, whose strings lie in one UTF-8 buffer.
``blocks`` walks that buffer in runs of whole texts and finds and hashes every
word with array operations, so no Python object is made per word.  A word's
hash is a polynomial over its bytes (wrapping at 2**64) followed by a mixing
step; equal words have equal hashes, and two different words share a hash with
a chance of about 2**-64.

Memory is about ten bytes per text byte of one block.  A block holds
``BLOCK_BYTES`` of text or one text, whichever is larger; hashing inside it
works on slices of ``SLICE_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    word: np.ndarray   # bool by byte
    value: np.ndarray  # hash value by byte


def _rule(separators: list[int], fold_case: bool) -> WordRule:
    word = np.ones(256, bool)
    word[separators] = False
    value = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        value[65:91] = value[97:123]
    return WordRule(word, value)


_SPACES = [0x20, *range(0x09, 0x0E)]
#: Runs of anything but ASCII white space, as written.
PLAIN = _rule(_SPACES, fold_case=False)
#: Runs of anything but ASCII white space, with A-Z lower-cased.
FOLDED = _rule(_SPACES, fold_case=True)
#: Runs of ASCII letters and digits and of all other characters beyond ASCII,
#: with A-Z lower-cased.
ALNUM = _rule([b for b in range(128) if not chr(b).isalnum()], fold_case=True)


@dataclass
class Block:
    """The words of the texts ``first_row`` to ``first_row + n - 1`` of a batch."""

    first_row: int
    data: np.ndarray    # the texts' bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64 by word
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1] - 1
    texts: np.ndarray   # and the bytes texts[i] to texts[i + 1] - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word the position of its text in the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.n_words)


_forward, _backward = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: WordRule) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + SLICE_BYTES, "right")))
        size = ends[j - 1] - lo
        forward, backward = (_forward, _backward) if size <= SLICE_BYTES else (
            _powers(_BASE, size), _powers(_INVERSE, size))  # one longer word
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(rule.value[data[lo:ends[j - 1]]] * forward[:size], out=sums[1:])
        s = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[s]) * backward[s]
        i = j
    return mix(out)


def blocks(texts: pa.Array | pa.ChunkedArray, rule: WordRule, hashed: bool = True) -> Iterator[Block]:
    """Every text of a string column, in order; a null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        part, at = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        is_word = np.zeros(len(part) + 2, bool)
        is_word[1:-1] = rule.word[part]
        begins = is_word[1:-1] & ~is_word[:-2]
        stops = is_word[1:-1] & ~is_word[2:]
        firsts = at[:-1][at[:-1] < at[1:]]  # of texts that aren't empty
        begins[firsts] = is_word[firsts + 1]
        lasts = firsts[1:] - 1
        stops[lasts] = is_word[lasts + 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Block(row, part, starts, ends,
                    _hash(part, starts, ends, rule) if hashed else np.empty(0, np.uint64),
                    np.searchsorted(starts, at), at)
        row = end


def with_word_counts(df: DataFrame, rule: WordRule, column: str) -> DataFrame:
    """``df`` with the number of words of ``text`` in ``column`` instead of the text."""
    kept = df.drop("text", column)
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [b.n_words for b in blocks(batch["text"], rule, hashed=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(np.concatenate(counts) if counts else [], pa.int64())],
                [*names, column])
    return df.select(*names, F.col("text").cast("string")).mapInArrow(
        run, StructType([*kept.schema.fields, StructField(column, LongType())]))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words; windows may cross texts."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:m].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[k:k + m]
    return mix(out)


def inside(block: Block, n: int) -> np.ndarray:
    """Whether the window of ``n`` words at each start lies within one text."""
    m = len(block.hashes) - n + 1
    if m <= 0:
        return np.empty(0, bool)
    ok = np.ones(m + n, bool)
    for k in range(1, n):  # the last n - 1 starts of every text
        last = block.bounds[1:] - k
        ok[last[last >= block.bounds[:-1]]] = False
    return ok[:m]
