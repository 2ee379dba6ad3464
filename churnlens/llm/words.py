"""Words and word hashes shared by the operators that compare texts.

A word is a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Frequent words come early; more of them would cost memory and save no time.
_MEMO_WORDS = 50_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class _WordHashes(dict):
    """Hash of each word; the first words seen stay in memory, later ones are computed each time."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < _MEMO_WORDS:
            self[word] = value
        return value


_HASHES = _WordHashes()


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts of a batch one at a time, so that only one of them is in memory twice."""
    return (text.as_py() for text in column)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of the texts of one batch stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in UTF-8; ``lower`` turns A-Z into a-z first. Null has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def stir(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order is random."""
    values = values ^ (values >> _HALF)
    values *= _STIR
    values ^= values >> _HALF
    values *= _STIR
    values ^= values >> _HALF
    return values


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words, from the hashes of the words."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    done, block, size = 0, hashes, 1
    # Runs of 1, 2, 4, ... words are combined as the binary digits of the length ask.
    while True:
        if length & size:
            total = total * _power(size) + block[done : done + count]
            done += size
        if done == length:
            return stir(total)
        block = block[: len(block) - size] * _power(size) + block[size:]
        size *= 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), exponent, 1 << 64))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run of all its words."""
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(size, len(words))))
