"""Splitting many texts into words at once, in Arrow and numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at a time; a longer text forms a part by itself.
PART_BYTES = 6_000_000


class Words(NamedTuple):
    """Words of several texts: text i has ``codes[starts[i]:starts[i + 1]]``, each a place in ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def parts(texts: pa.Array, most: int = PART_BYTES) -> Iterator[pa.Array]:
    """Cut ``texts`` into runs of about ``most`` bytes; no text is cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space; NULL has none. ``lower`` folds A-Z."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat, starts = lists.flatten(), starts - starts[0]
    filled = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(filled)])[starts]
    words = flat.filter(pa.array(filled)).dictionary_encode()
    return Words(starts, words.indices.to_numpy(zero_copy_only=False), words.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(words):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the words of each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]
