"""Words and shingles of many texts at once, as NumPy arrays of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2**20
SLICE_ROWS = 4096
SPACE = ord(" ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns separators into spaces."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, from ``firsts[t]`` on."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a task's memory depends on the longest text and not on the batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        filled = (
            np.cumsum(np.maximum(sizes, max_bytes // max_rows), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise([*find_run_starts(filled), len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    """The words of each text after translation by ``alphabet``. A null text has none."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([*encoded, b" " * 8]).translate(alphabet)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return TokenizedTexts(
        data,
        starts,
        ends,
        _hash_words(data, starts, ends - starts),
        bounds[:-1],
        np.diff(bounds),
    )


def shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of ``width`` words within a text: the text, the run's first word and its hash."""
    counts = np.maximum(words.counts - width + 1, 0)
    firsts = concat_ranges(words.firsts, counts)
    return (
        np.repeat(np.arange(len(counts)), counts),
        firsts,
        _hash_shingles(words.hashes, firsts, width),
    )


def hash_distinct_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each distinct shingle, by text. A text of fewer words is one shingle."""
    owners, _, hashes = shingles(words, width)
    for length in range(1, width):
        if len(short := np.flatnonzero(words.counts == length)):
            places = np.searchsorted(owners, short)
            hashes = np.insert(
                hashes,
                places,
                _hash_shingles(words.hashes, words.firsts[short], length),
            )
            owners = np.insert(owners, places, short)
    for start, end in pairwise([*find_run_starts(owners), len(owners)]):
        hashes[start:end].sort()
    distinct = find_run_starts(owners, hashes)
    return owners[distinct], hashes[distinct]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and every row that differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each start, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64: a permutation of the 64-bit numbers in which every bit affects all others."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _hash_shingles(hashes: np.ndarray, firsts: np.ndarray, width: int) -> np.ndarray:
    combined = np.full(len(firsts), width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset:][firsts]
    return splitmix64(combined)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash eight bytes at a time. Each block is told apart by how many of the word's bytes are left."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        beyond_word = (64 - 8 * np.minimum(left, 8)).astype(np.uint64)
        return splitmix64(
            (blocks[at] << beyond_word) ^ (left.astype(np.uint64) * _HASH_MULTIPLIER)
        )

    hashes = hash_blocks(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    np.add.at(
        hashes, word, hash_blocks(starts[word] + skipped, lengths[word] - skipped)
    )
    return hashes
