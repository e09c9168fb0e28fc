"""Finds licence names and notices in texts through a positional index of their rare words.

Which licence words are rare is counted over the whole corpus first: "mit" names a licence in
English and is among the most frequent words in German.  The index holds, for every wording, the
places of its rarest words.  Of its key phrases' words the rarest one is looked up in the texts; each
place where it stands fixes where the wording would have to begin.  The other rare words must then
stand at the same relative positions, give or take a few words in long wordings, and the key phrases
must stand there word for word.  A name is its own key phrase, so all its places are found.

Words are runs of letters and digits, with A-Z taken as a-z; letters beyond ASCII belong to words.
"""

from __future__ import annotations

import math
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.licence_texts import IDENTIFIERS, NAMES, NOTICES
from pitwall.llm.words import Words, split_words, text_chunks, word_hash

SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Words of a wording that are compared by place, and the share of their weight that must be there.
RARE_WORDS = 12
LEAST_SHARE = 0.6

#: A word may be off its place by one word for so many words of the wording.
WORDS_PER_SHIFT = 12

PLACES = "id long, n_words long, places array<struct<label:string,start:long,score:double,name:boolean>>"


class Wording(NamedTuple):
    """A name or notice: its words, and its key phrases by their place in it."""

    label: str
    words: tuple[str, ...]
    phrases: tuple[tuple[int, int], ...]
    name: bool


def words_of(text: str) -> tuple[str, ...]:
    """The words of a licence text, which is ASCII."""
    return tuple(re.findall("[0-9a-z]+", text.lower()))


@cache
def wordings() -> list[Wording]:
    """All names, notices and identifiers to search for."""
    whole = [(label, name, (name,), True) for name, label in NAMES.items()]
    whole += [(label, f"SPDX License Identifier {i}", (f"SPDX License Identifier {i}",), False)
              for i, label in IDENTIFIERS.items()]
    found = []
    for label, text, keys, name in whole + [(*notice, False) for notice in NOTICES]:
        words, phrases = words_of(text), []
        for key in map(words_of, keys):
            start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            phrases.append((start, start + len(key)))
        found.append(Wording(label, words, tuple(phrases), name))
    return found


class LicenceIndex:
    """Places of rare licence words in the wordings; ``weights`` tells how rare each word is."""

    def __init__(self, weights: dict[str, float]):
        self.wordings, self.weights = wordings(), weights
        self.vocabulary = _vocabulary()
        self.hashes = {w: np.uint64(h) for h, w in zip(self.vocabulary.tolist(), _words_by_hash())}
        self.rare = [sorted(range(len(w.words)), key=lambda i: (-weights[w.words[i]], i))[:RARE_WORDS]
                     for w in self.wordings]

    def find(self, w: Words) -> tuple[np.ndarray, ...]:
        """Document, wording, first word and score of every place, sorted by document and word."""
        where, word = _licence_words(w, self.vocabulary)
        order = np.argsort(word, kind="stable")
        where, cuts = where[order], np.searchsorted(word[order], np.arange(len(self.vocabulary) + 1))
        at = {name: where[cuts[i]:cuts[i + 1]] for i, name in enumerate(_words_by_hash())}
        found = [self._places(w, at, i) for i in range(len(self.wordings))]
        doc, wording, start, score = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((wording, start, doc))
        return doc[order], wording[order], start[order], score[order]

    def _places(self, w: Words, at: dict[str, np.ndarray], number: int) -> tuple[np.ndarray, ...]:
        wording = self.wordings[number]
        key = max((i for a, b in wording.phrases for i in range(a, b)),
                  key=lambda i: (self.weights[wording.words[i]], -i))
        start = at[wording.words[key]] - key
        doc = np.searchsorted(w.offsets, start + key, "right") - 1
        begin, end = w.offsets[doc], w.offsets[doc + 1]
        shift = len(wording.words) // WORDS_PER_SHIFT

        def near(places: np.ndarray, offset: int) -> np.ndarray:
            """Whether one of the sorted places is where ``offset`` should be."""
            lowest = np.maximum(start + offset - shift, begin)
            place = np.append(places, len(w.hashes) + shift)[np.searchsorted(places, lowest)]
            return place <= np.minimum(start + offset + shift, end - 1)

        weights = np.array([self.weights[wording.words[i]] for i in self.rare[number]])
        score = np.zeros(len(start))
        if len(start):
            there = np.array([near(at[wording.words[i]], i) for i in self.rare[number]])
            score = weights @ there / weights.sum()
        fits = score >= LEAST_SHARE
        for a, b in wording.phrases:
            if fits.any():
                fits &= near(self._phrase_places(w, at, wording.words[a:b]), a)
        return doc[fits], np.full(fits.sum(), number), np.maximum(start, begin)[fits], score[fits]

    def _phrase_places(self, w: Words, at: dict[str, np.ndarray], phrase: tuple[str, ...]) -> np.ndarray:
        """Where the phrase stands word for word within one document."""
        rarest = max(range(len(phrase)), key=lambda i: self.weights[phrase[i]])
        place = at[phrase[rarest]]
        doc = np.searchsorted(w.offsets, place, "right") - 1
        start = place - rarest
        start = start[(start >= w.offsets[doc]) & (start + len(phrase) <= w.offsets[doc + 1])]
        for i, word in enumerate(phrase):
            start = start[w.hashes[start + i] == self.hashes[word]]
        return start


@cache
def _words_by_hash() -> list[str]:
    return sorted({word for w in wordings() for word in w.words}, key=lambda w: word_hash(w.encode()))


@cache
def _vocabulary() -> np.ndarray:
    return np.array([word_hash(w.encode()) for w in _words_by_hash()], np.uint64)


def _licence_words(w: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of licence words, and which word of the vocabulary each is."""
    at = np.minimum(np.searchsorted(vocabulary, w.hashes), len(vocabulary) - 1)
    where = np.flatnonzero(vocabulary[at] == w.hashes)
    return where, at[where]


def _count_rows(batches):
    """Documents that hold each licence word, and under -1 all documents."""
    vocabulary = _vocabulary()
    for batch in batches:
        held = np.zeros(len(vocabulary), np.int64)
        for first, last, data, offsets in text_chunks(batch.column(0)):
            w = split_words(data, offsets, True, SEPARATORS)
            where, word = _licence_words(w, vocabulary)
            doc = np.searchsorted(w.offsets, where, "right") - 1
            held += np.bincount(np.unique(doc * len(vocabulary) + word) % len(vocabulary),
                                minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(held))),
                                          pa.array(np.append(batch.num_rows, held))], ["word", "docs"])


def word_weights(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """The inverse document frequency of every licence word, over all texts."""
    counted = (docs.select(text_col).mapInArrow(_count_rows, "word long, docs long")
               .groupBy("word").agg(F.sum("docs").alias("docs")).collect())
    held = {r.word: r.docs for r in counted}
    return {w: math.log((2 + held.get(-1, 0)) / (1 + held.get(i, 0)))
            for i, w in enumerate(_words_by_hash())}


def _place_rows(weights: dict[str, float]):
    def rows(batches):
        index = LicenceIndex(weights)
        labels = pa.array([w.label for w in index.wordings])
        names = np.array([w.name for w in index.wordings])
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                w = split_words(data, offsets, True, SEPARATORS)
                doc, wording, start, score = index.find(w)
                places = pa.StructArray.from_arrays(
                    [labels.take(pa.array(wording)), pa.array(start - w.offsets[doc]), pa.array(score),
                     pa.array(names[wording])], ["label", "start", "score", "name"])
                cuts = np.searchsorted(doc, np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(w.offsets)),
                     pa.ListArray.from_arrays(cuts, places)], ["id", "n_words", "places"])
    return rows


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a text names a licence or carries its notice.

    Returns the id, ``n_words`` and ``places`` in the order of the text: label, start (in words,
    from 0), score (the share of the wording's rare words found in place, by weight) and ``name``
    (whether the place is a bare name).  Null and empty texts have no words and no places; rows that
    repeat an id are searched one by one.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_place_rows(word_weights(docs, text_col)), PLACES).withColumnRenamed("id", id_col))


def licence_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: its licences by name, and all that names and notices tell.

    ``n_base`` counts the names, which start at ``first_word`` at the earliest and ``last_word`` at
    the latest; ``base_labels`` and ``labels`` are sorted and joined by commas, empty without any.
    ``score`` is that of the best place, 0 without any.
    """
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    named = F.filter("places", lambda p: p.getField("name"))
    starts = F.transform(named, lambda p: p.start)
    return find_licences(docs, id_col, text_col).select(
        id_col, "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.score)), F.lit(0.0)).alias("score"))
