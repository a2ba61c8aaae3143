"""How many tokens each text has, without keeping the tokens.

Texts are encoded in batches of about equal size in bytes, and only the lengths
leave a batch. A long text is cut where no token can reach across, so that the size
of a batch does not depend on the longest text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from freightlens.llm.words import filled, slices, split_words

BATCH_BYTES = 1 << 18
#: Distinct words whose number of tokens a worker remembers.
REMEMBERED = 1 << 20
#: A single space between two letters or digits: tokens begin at or behind it, whatever the tokenizer.
GAP = re.compile(r"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")


def cut(text: str, size: int, keep_space: bool) -> list[str]:
    """Pieces of about ``size`` characters that have, together, the tokens of the text."""
    pieces, start = [], 0
    while len(text) - start > size and (gap := GAP.search(text, start + size)):
        pieces.append(text[start:gap.start()])
        start = gap.start() if keep_space else gap.end()
    return [*pieces, text[start:]]


def batches_of(texts: list[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Texts in runs of about ``size`` bytes."""
    ends = np.cumsum([len(t.encode()) for t in texts])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
        yield texts[start:stop]
        start = stop


class TokenCounter:
    """Counts tokens by the library that a tokenizer file belongs to."""

    def __init__(self, definition: bytes, words_alone: bool):
        self.words_alone, self.keep_space = words_alone, definition.lstrip()[:1] == b"{"
        self.known: dict[str, int] = {}
        self.encode: Callable[[list[str]], list]
        if self.keep_space:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_buffer(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode = lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=definition)
            self.encode = lambda texts: model.encode(texts, num_threads=1)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        return np.fromiter((len(e) for batch in batches_of(texts) for e in self.encode(batch)), np.int64, len(texts))

    def of_words(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each distinct word, encoding only those that are not known yet."""
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known, missing = {}, words
        self.known.update(zip(missing, self.lengths(missing).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        if self.words_alone:
            words = split_words(texts, lower=False)
            each = self.of_words(words.vocabulary.to_pylist())[words.codes]
            ends = np.concatenate([[0], np.cumsum(each)])
            stops = np.cumsum(words.counts)
            return ends[stops] - ends[stops - words.counts]
        pieces = [cut(t, BATCH_BYTES, self.keep_space) for t in filled(texts).to_pylist()]
        owners = np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
        return np.bincount(owners, self.lengths([p for text in pieces for p in text]), len(pieces)).astype(np.int64)


def _counter(shared: Broadcast) -> TokenCounter:
    """This worker's counter, built once and kept with the broadcast value from task to task."""
    held = shared.value
    if "counter" not in held:
        held["counter"] = TokenCounter(held["definition"], held["words_alone"])
    return held["counter"]


def count_tokens(docs: DataFrame, tokenizer: str, words_alone: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, and
    repeated rows stay repeated. A null text counts as empty. ``tokenizer`` is a
    file, read on Spark's driver: ``.json`` of the tokenizers library or
    ``.model`` of sentencepiece. No begin or end token is added. With
    ``words_alone``, for tokenizers that drop white space, texts are cut at all
    white space and each distinct word is encoded once.
    """
    with open(tokenizer, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read(), "words_alone": words_alone})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for rows in slices(batches):
            texts = filled(rows.column("text"))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
