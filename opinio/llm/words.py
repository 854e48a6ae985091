"""Words and shingles of whole text columns as 64-bit hashes, computed with numpy.

Everything works on the UTF-8 buffer of an Arrow column at once, in blocks of
a few megabytes, so memory stays bounded however long the texts are.  Equal
words always have equal hashes.  Two different words share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Most bytes of text that are hashed together; a single longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte value whether it belongs to a word; ``separators`` lists those that don't."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


# Words are what stands between white space.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
# Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
# The same without digits.
LETTERS = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: np.uint64) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return powers(_ODD), powers(_ODD_INVERSE)


@dataclass
class Words:
    """The words of some texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text i."""

    data: np.ndarray      # lower-cased bytes of all texts
    starts: np.ndarray    # first byte of each word in data
    ends: np.ndarray      # byte after each word
    offsets: np.ndarray   # first word of each text, and the number of words
    hashes: np.ndarray    # uint64

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self)), self.counts())

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def lines(self, chosen: np.ndarray) -> str:
        """The chosen words, each followed by a line feed."""
        size = self.ends[chosen] - self.starts[chosen] + 1
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[chosen] - ends + size, size)
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[ends - 1] = 10
        return out.tobytes().decode("utf-8", "replace")


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string column as one array in which null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    return column.fill_null("") if column.null_count else column


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [start, end) of texts that have at most ``limit`` bytes together, or are one text."""
    offsets = _offsets(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(len(column), max(end, at + 1))
        yield at, end
        at = end


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


def split_words(column: pa.Array, inside: np.ndarray, lower: bool = True, opens: bytes = b"") -> Words:
    """Split all texts of a ``text_column`` into words, with A-Z in lower case unless ``lower`` is false.

    The byte ``opens`` also starts a word wherever another byte is before it.
    """
    if not len(column):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64), np.zeros(0, np.uint64))
    offsets = _offsets(column)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _LOWER[data] if lower else data
    size = len(data)
    # A byte opens a word if the one before it is no part of a word or of the same text.
    part = np.zeros(size + 1, bool)
    part[:size] = inside[data]
    before = np.zeros(size + 1, bool)
    before[1:] = part[:-1]
    cut = offsets[:-1][offsets[:-1] < size]
    begin = part & ~before
    begin[cut] = part[cut]
    closes = before & ~part
    closes[cut] |= before[cut]
    if opens:
        new = data == opens[0]
        new[1:] &= ~new[:-1]
        new[:1] = False
        begin[:-1] |= new
        closes[:-1] |= new
    starts = np.flatnonzero(begin)
    ends = np.flatnonzero(closes)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash_spans(data, starts, ends))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _powers(max(BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text in them.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.  Repeated shingles are kept.
    """
    count = words.counts()
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    left = np.repeat(words.offsets[1:], runs) - first
    total = np.zeros(len(first), np.uint64)
    whole = bool((left >= size).all())
    for k in range(size):
        total *= _ODD
        total += padded[first + k] if whole else np.where(left > k, padded[first + k], np.uint64(k + 1))
    return mix(total), offsets


def distinct_by_text(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text in ascending order, and their offsets."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(offsets) - 1))])
