"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from freightlens.llm.words import filled, split_words


class TextEncoder:
    """Encodes texts with a tokenizer that splits at white space and ignores case.

    For such a tokenizer a text's ids are the ids of its words in a row, so
    each distinct word is encoded once and remembered, up to ``remembered``
    words; further ones are encoded whenever they occur. Dots and commas that
    end a word are tokens of their own and are remembered apart from it.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.known = pa.array([""], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word's ids are remembered, after encoding those that are not known yet."""
        places = pc.index_in(words, value_set=self.known)
        if places.null_count:
            missing = words.filter(pc.is_null(places)).unique()
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(
                missing.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False)]
            new = pc.add(pc.index_in(words, value_set=missing), pa.scalar(len(self.known), pa.int32()))
            places = pc.coalesce(places, new)
            self.known = pa.concat_arrays([self.known, missing])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32)])
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return np.asarray(places)

    def _forget(self) -> None:
        if len(self.known) > self.remembered:
            self.known, self.ends = self.known[:self.remembered], self.ends[:self.remembered]
            self.ids = self.ids[:self.ends[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text; null counts as empty."""
        texts = filled(texts)
        # A control token is matched as it is written, so texts that may hold one keep their case.
        words = split_words(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)), lower=False)
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        whole = words.vocabulary
        stems = pc.ascii_rtrim(whole, ".,")
        # Letters that lower case or composition would split into a letter and a mark, such as İ, keep their dots.
        apart = pc.match_substring_regex(stems, r"[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ]$")
        tails = pc.if_else(apart, pc.replace_substring_regex(whole, r"(?s)^.*[^.,]([.,]*)$", r"\1"), "")
        tails = tails.dictionary_encode()
        places = self._places(pa.concat_arrays([pc.if_else(apart, stems, whole), tails.dictionary]))
        pieces = np.stack([places[:len(whole)], places[len(whole):][tails.indices]], axis=1)[words.codes].ravel()
        starts = np.concatenate([[0], self.ends[:-1]])
        each = (self.ends - starts)[pieces]
        ends = np.cumsum(each)
        ids = self.ids[np.repeat(starts[pieces] - (ends - each), each) + np.arange(ends[-1])]
        self._forget()
        before = np.concatenate([[0], ends])
        stops = np.cumsum(words.counts) * 2
        return ids, before[stops] - before[stops - 2 * words.counts]


def encoder(shared: Broadcast) -> TextEncoder:
    """This worker's encoder, built once and kept with the broadcast value from task to task."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = TextEncoder(held["definition"])
    return held["encoder"]


def share_definition(spark: SparkSession, definition: str) -> Broadcast:
    """A tokenizer's definition (a few MB of JSON text) for the tasks of a job."""
    return spark.sparkContext.broadcast({"definition": definition})


def definition_of(path: str) -> str:
    """A tokenizer file's text, read on the driver, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
