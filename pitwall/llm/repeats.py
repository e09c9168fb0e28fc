"""Removes passages that already occurred earlier in the corpus, wherever they stand.

Seed and extend.  Of every window of ``length`` words one short word sequence, the anchor, is
chosen by its content alone (winnowing), so equal windows always share their anchor.  An
anchor is extended both ways to the span of all windows that chose it.  Joined on anchors,
a span that occurred before is a repeat as a whole; spans that share an anchor but differ
further out are compared window by window.  What remains per document are maximal repeats.

No pair of documents is ever formed: each span or window is compared with its first
occurrence only, and repeats within one run of texts are settled before the shuffle, so a
passage that stands in a third of all documents reaches its task as a few rows.

Sequences are compared by 64-bit hashes.  Null and empty texts have no words.  Of documents
with the same id and text the windows count as equally early, so none is removed for the
other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.words import (Sequences, Words, mix, signed, split_words, text_chunks, within,
                               word_chunks)

ANCHOR_WORDS = 4
SPANS = "anchor long, span long, id long, start int, windows int, known boolean"


def _windows(w: Words, length: int) -> tuple[np.ndarray, ...]:
    """All windows of the texts: start, document, anchor place, anchor hash; and the hasher."""
    sequences = Sequences(w.hashes)
    starts, owner = within(w.offsets, length)
    if not len(starts):
        return starts, owner, starts, np.zeros(0, np.uint64), sequences
    first = np.arange(len(w.hashes) - ANCHOR_WORDS + 1)
    grams = sequences.hash(first, first + ANCHOR_WORDS)
    views = np.lib.stride_tricks.sliding_window_view(grams, length - ANCHOR_WORDS + 1)
    place = starts + views.argmin(axis=1)[starts]
    return starts, owner, place, grams[place], sequences


def _repeats_here(sequence: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which sequences also start earlier within the same run of texts."""
    order = np.lexsort((start, doc, sequence))
    later, earlier = order[1:], order[:-1]
    again = np.zeros(len(sequence), bool)
    again[later] = (sequence[later] == sequence[earlier]) & (
        (doc[later] != doc[earlier]) | (start[later] != start[earlier]))
    return again


def _apart(key: np.ndarray, known: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The keys to meet by; known repeats get one of their own, so that they meet nothing."""
    return np.where(known, mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64)), key)


def _span_rows(length: int):
    def rows(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, w in word_chunks(batch.column(1)):
                starts, owner, place, anchor, sequences = _windows(w, length)
                if not len(starts):
                    continue
                new = np.ones(len(starts), bool)
                new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                windows = np.diff(np.append(at, len(starts)))
                span = sequences.hash(starts[at], starts[at] + windows + length - 1)
                doc = ids[first + owner[at]]
                start = starts[at] - w.offsets[owner[at]]
                again = _repeats_here(span, doc, start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(_apart(anchor[at], again, doc, start))), pa.array(signed(span)),
                     pa.array(doc), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(again)],
                    ["anchor", "span", "id", "start", "windows", "known"])
    return rows


def _window_rows(length: int):
    """The single windows of the spans named in ``spans`` of each document."""
    def rows(batches):
        for batch in batches:
            ids, spans = batch.column(0).to_numpy(), batch.column(2)
            for first, last, w in word_chunks(batch.column(1)):
                part = spans.slice(first, last - first)
                flat = part.flatten()
                owner = np.repeat(np.arange(last - first), pa.compute.list_value_length(part))
                start, windows = (flat.field(i).to_numpy() for i in (0, 1))
                row = np.repeat(np.arange(len(start)), windows)
                step = np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
                begin = start[row] + step + w.offsets[owner[row]]
                doc, start = ids[first + owner[row]], start[row] + step
                window = Sequences(w.hashes).hash(begin, begin + length)
                again = _repeats_here(window, doc, start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(_apart(window, again, doc, start))), pa.array(doc),
                     pa.array(start.astype(np.int32)), pa.array(again)],
                    ["window", "id", "start", "known"])
    return rows


def _starts_earlier(*sequence: str) -> Column:
    """Whether the same sequence also starts in an earlier document, or earlier in this one."""
    place = F.struct("id", "start")
    return place != F.first(place).over(Window.partitionBy(*sequence).orderBy("id", "start"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 20) -> DataFrame:
    """Words that lie in a window whose words also start earlier, as (id, start, windows).

    A row covers words ``start`` to ``start + windows + length - 2`` of its document; rows may
    overlap.  Earlier means a smaller id, or a smaller start in the same document.
    """
    if length < ANCHOR_WORDS:
        raise ValueError(f"a repeat has at least {ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = texts.mapInArrow(_span_rows(length), SPANS)
    by_anchor = Window.partitionBy("anchor")
    marks = stored(
        spans.withColumn("variants", F.min("span").over(by_anchor) != F.max("span").over(by_anchor))
        .withColumn("repeat", F.col("known") | _starts_earlier("anchor", "span"))
        .filter(F.col("repeat") | F.col("variants")).select("id", "start", "windows", "repeat"),
        "repeats")
    unsure = (marks.filter(~F.col("repeat")).groupBy("id")
              .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    single = (texts.join(unsure, "id").select("id", "text", "spans")
              .mapInArrow(_window_rows(length), "window long, id long, start int, known boolean"))
    later = (single.withColumn("repeat", F.col("known") | _starts_earlier("window"))
             .filter("repeat").select("id", "start", F.lit(1).alias("windows")))
    return marks.filter("repeat").select("id", "start", "windows").unionAll(later)


def _keep(length: int, with_text: bool):
    def rows(batches):
        for batch in batches:
            ids, texts, spans = batch.column(0), batch.column(1), batch.column(2)
            for first, last, data, offsets in text_chunks(texts):
                w = split_words(data, offsets)
                part = spans.slice(first, last - first)
                flat = part.flatten()
                owner = np.repeat(np.arange(last - first),
                                  pa.compute.fill_null(pa.compute.list_value_length(part), 0))
                begin = flat.field(0).to_numpy() + w.offsets[owner]
                end = begin + flat.field(1).to_numpy() + length - 1
                depth = np.zeros(len(w.starts) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
                keep = np.cumsum(depth[:-1]) == 0
                # Kept words and one blank after each, moved together in one step.
                starts, ends = w.starts[keep], w.ends[keep]
                sizes = ends - starts + 1
                ahead = np.cumsum(sizes) - sizes
                source = np.arange(int(sizes.sum())) + np.repeat(starts - ahead, sizes)
                joined = np.append(data, np.uint8(32))[source] if len(source) else np.zeros(0, np.uint8)
                joined[ahead + sizes - 1] = 32
                kept_before = np.append(0, np.cumsum(keep))[w.offsets]
                cuts = np.append(ahead, len(joined))[kept_before]
                blob = joined.tobytes()
                kept = [blob[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])]
                words = np.diff(w.offsets)
                columns = [ids.slice(first, last - first), pa.array(words),
                           pa.array(words - np.diff(kept_before))]
                columns.append(pa.array([k.decode() for k in kept]) if with_text else
                               pa.array([hashlib.sha256(k).hexdigest() for k in kept]))
                yield pa.RecordBatch.from_arrays(
                    columns, ["id", "n_words", "n_removed", "kept" if with_text else "kept_sha256"])
    return rows


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 20, digest: bool = False) -> DataFrame:
    """Every document without the words of repeated windows, in the order of its words.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``: the remaining words joined by one
    blank (with ``digest``, ``kept_sha256`` instead, so that texts need not be stored).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = (repeated_spans(docs, id_col, text_col, length).groupBy("id")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    last = "kept_sha256 string" if digest else "kept string"
    return (texts.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(_keep(length, not digest), f"id long, n_words long, n_removed long, {last}")
            .withColumnRenamed("id", id_col))
