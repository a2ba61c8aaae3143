"""Splitting texts into words inside Arrow batches.

A word is a maximal run of characters other than the space and the control
characters 9 to 13. Nothing here loops over words in Python: texts become one
dictionary of distinct words plus an integer per word, so hashing, counting or
tokenising costs as much as a batch has distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Words:
    """The words of a few texts, in order."""

    vocabulary: pa.Array
    """Distinct words."""
    codes: np.ndarray
    """Each word's place in the vocabulary."""
    counts: np.ndarray
    """Words per text."""

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def filled(texts: pa.Array) -> pa.Array:
    """Texts with null as the empty text."""
    return pc.fill_null(texts.cast(pa.string()), "")


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of each text; ``lower`` turns A-Z, and nothing else, into lower case."""
    texts = filled(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owners = lists.value_parent_indices() if hasattr(lists, "value_parent_indices") else pc.list_parent_indices(lists)
    kept = np.asarray(owners)[np.asarray(real)]
    encoded = flat.filter(real).dictionary_encode()
    return Words(encoded.dictionary, np.asarray(encoded.indices), np.bincount(kept, minlength=len(texts)))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    distinct = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[words.codes] if len(distinct) else np.zeros(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that sums and remainders of them are evenly spread."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64))
        start, taken = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, taken + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, taken = stop, int(ends[stop - 1])
