"""Aligns the tokens that two tokenizers make of the same texts, and counts which ids belong together.

Both sides' tokens are laid over the text's bytes.  Where a token of either side ends at the
same byte, a group closes; within it, tokens whose bytes overlap are linked.  How many documents
hold a pair of ids linked tells which id of the other side is usual for it.

The pairs are counted by external spill counting, with Spark's shuffle as the place to spill:

1. each run of texts keeps its pairs sorted, first side major, with the documents that hold them;
2. its distinct pairs are dealt by their first id into compressed runs, one for each part;
3. a task merges the runs of one part through a heap.  All runs' pairs of one first id arrive
   together, which gives their counts and the highest of them, and these go back to every run;
4. each run adds up its documents' counts.

Only a run's distinct pairs are shuffled for counting, so an id that most documents hold costs
one short slice for each run.
"""

from __future__ import annotations

import hashlib
import os
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.encode import OTHER_SPACE, REMEMBERED_IDS, Encoder, encoder
from pitwall.llm.tables import stored
from pitwall.llm.words import byte_sequences, split_words, text_chunks

#: Distinct pairs of all runs that one task merges, about.
PAIRS_PER_PART = 2_000_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
DOC = f"id long, {', '.join(f'{n} long' for n in COUNTS)}, groups_sha256 string"
RUN = f"run long, n_pairs long, docs array<struct<{DOC.replace(' ', ':').replace(',:', ',')}>>, " \
      "pairs binary, held binary, docs_of_pairs binary, links binary"
CARRIAGE_RETURN = 13


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes(), 1)


def _unpacked(blob: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), dtype)


class Side(Encoder):
    """One tokenizer's ids, with the bytes of each; a worker keeps the ids of the words it met.

    The id after the last one stands for a word that the tokenizer does not give back; one that is
    ``exact`` gives back every word.
    """

    def __init__(self, encode, id_bytes: list[bytes], exact: bool):
        self.encode, self.id_bytes, self.exact = encode, id_bytes, exact
        self.sizes_of_ids = np.array([*map(len, id_bytes), 0])
        names = [str(i).encode() for i in range(len(id_bytes))]
        #: How an id is written where it opens a group's side, and behind another id.
        self.shown = [np.array([mark + n for n in names], object) for mark in (b";", b"|", b",")]
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.exact:
            return self.encode(texts)
        at = self.id_bytes.__getitem__
        return [ids if b"".join(map(at, ids)) == text.encode() else [len(self.id_bytes)]
                for text, ids in zip(texts, self.encode(texts))]

    def ids_of(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) \
            -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and how many lie before each word."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        at = self._entries(hashes, data, starts, ends)
        before = np.append(0, np.cumsum(self.sizes[at]))
        source = np.arange(before[-1]) + np.repeat(self.where[at] - before[:-1], self.sizes[at])
        return self.ids[source].astype(np.int64), before


def _bytes_side(path: str) -> Side:
    tokenizer = encoder(path).tokenizer
    id_bytes = [b""] * tokenizer.n_vocab
    for token in tokenizer.token_byte_values():
        id_bytes[tokenizer.encode_single_token(token)] = token
    return Side(lambda texts: [tokenizer.encode_ordinary(t) for t in texts], id_bytes, exact=True)


def _pieces_side(path: str) -> Side:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    id_bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode()
                for i, p in enumerate(pieces)]

    def encode(texts: list[str]) -> list[list[int]]:
        # The model puts a blank before what it is given, unless that is empty.
        coded = model.encode([t.removeprefix(" ") for t in texts], num_threads=1)
        return [[model.piece_to_id("\u2581")] if t == " " else ids if t.startswith(" ") else ids[1:]
                for t, ids in zip(texts, coded)]
    return Side(encode, id_bytes, exact=False)


def _in_groups(closed: np.ndarray) -> np.ndarray:
    """Each token's group, given which tokens close one."""
    return np.cumsum(closed) - closed


class Aligner:
    """Aligns texts that begin with a blank, encoding each distinct word once.

    Neither tokenizer merges across the end of a word, unless a carriage return follows or the
    text holds white space beyond ASCII; such places are not cut.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = _bytes_side(a_path), _pieces_side(b_path)

    def align(self, ids: pa.Array, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) \
            -> tuple[pa.StructArray, list[np.ndarray]]:
        """Rows of some documents, and their pairs: distinct ones, holders, documents, links.

        ``whole`` marks texts that must not be cut.
        """
        w = split_words(data, offsets)
        ends = w.ends[np.append(data, np.uint8(0))[w.ends] != CARRIAGE_RETURN]
        ends = ends[~whole[np.searchsorted(offsets, ends) - 1]]
        cuts = np.sort(np.concatenate([ends, offsets]))
        cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
        words = byte_sequences(data).hash(cuts[:-1], cuts[1:]), data, cuts[:-1], cuts[1:]
        (a, a_before), (b, b_before) = self.a.ids_of(*words), self.b.ids_of(*words)
        bounds, n = np.searchsorted(cuts, offsets), len(ids)
        a_doc, b_doc = (np.repeat(np.arange(n), np.diff(before[bounds])) for before in (a_before, b_before))
        lossy = (np.bincount(a_doc[a == len(self.a.id_bytes)], minlength=n)
                 + np.bincount(b_doc[b == len(self.b.id_bytes)], minlength=n)) > 0
        a, a_doc, b, b_doc = a[~lossy[a_doc]], a_doc[~lossy[a_doc]], b[~lossy[b_doc]], b_doc[~lossy[b_doc]]
        # Both sides now cover the same bytes, so places count through all documents.
        a_end, b_end = np.cumsum(self.a.sizes_of_ids[a]), np.cumsum(self.b.sizes_of_ids[b])
        first = np.searchsorted(b_end, a_end - self.a.sizes_of_ids[a], "right")
        last = np.searchsorted(b_end, a_end)
        links = last - first + 1
        closed, b_closed = b_end[last] == a_end, np.zeros(len(b), bool)
        b_closed[last[closed]] = True
        group, b_group = _in_groups(closed), _in_groups(b_closed)
        other = np.arange(links.sum()) + np.repeat(first - (np.cumsum(links) - links), links)
        doc = np.repeat(a_doc, links)
        counts = [np.bincount(d, minlength=n) for d in (a_doc, b_doc, a_doc[closed], doc)]
        rows = pa.StructArray.from_arrays(
            [ids, *map(pa.array, counts), pa.array(self._digests(a, group, b, b_group, counts))],
            ["id", *COUNTS, "groups_sha256"])
        return rows, _held_pairs(np.repeat(a, links) << 32 | b[other], doc, n)

    def _digests(self, a: np.ndarray, group: np.ndarray, b: np.ndarray, b_group: np.ndarray,
                 counts: list[np.ndarray]) -> list[str]:
        """Per document the digest of its groups, each written as its ids of either side."""
        shown = np.empty(len(a) + len(b), object)
        opens, b_opens = (np.append(True, g[1:] != g[:-1])[:len(g)] for g in (group, b_group))
        place = np.arange(len(a)) + np.searchsorted(b_group, group)
        b_place = np.arange(len(b)) + np.searchsorted(group, b_group, "right")
        for side, ids, at, new, mark in ((self.a, a, place, opens, 0), (self.b, b, b_place, b_opens, 1)):
            shown[at[new]] = side.shown[mark][ids[new]]
            shown[at[~new]] = side.shown[2][ids[~new]]
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        return [hashlib.sha256(b"".join(shown[i:j].tolist())[1:]).hexdigest() if i < j else ""
                for i, j in zip([0] + ends, ends)]


def _held_pairs(links: np.ndarray, doc: np.ndarray, docs: int) -> list[np.ndarray]:
    """Distinct pairs, documents that hold each, those documents by pair, and their links."""
    pairs, number = np.unique(links, return_inverse=True)
    held, times = np.unique(number * docs + doc, return_counts=True)
    pair = held // max(docs, 1)
    return [pairs, np.bincount(pair, minlength=len(pairs)).astype(np.uint32),
            (held - pair * docs).astype(np.uint32), times.astype(np.uint32)]


_aligners: dict[tuple[str, str], Aligner] = {}


def _run_rows(a_path: str, b_path: str):
    def rows(batches):
        key, run = (a_path, b_path), TaskContext.get().partitionId() << 32
        if key not in _aligners:
            _aligners[key] = Aligner(*key)
        for batch in batches:
            whole = np.asarray(pc.match_substring_regex(batch.column(1), OTHER_SPACE)
                               .to_numpy(zero_copy_only=False), bool)
            for first, last, data, offsets in text_chunks(batch.column(1)):
                docs, held = _aligners[key].align(batch.column(0).slice(first, last - first), data,
                                                  offsets, whole[first:last])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.array([len(held[0])]),
                     pa.ListArray.from_arrays([0, len(docs)], docs),
                     *(pa.array([_packed(h)]) for h in held)],
                    ["run", "n_pairs", "docs", "pairs", "held", "docs_of_pairs", "links"])
                run += 1
    return rows


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (pairs >> 32) % parts


def _dealt_rows(parts: int):
    """Each run's pairs and their holders, by part."""
    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pairs, held = _unpacked(row["pairs"], "i8"), _unpacked(row["held"], "u4")
                part = _part(pairs, parts)
                order = np.argsort(part, kind="stable")
                present, at = np.unique(part[order], return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(present), "run": pa.array([row["run"]] * len(present), pa.int64()),
                    "pairs": pa.array([_packed(pairs[i]) for i in np.split(order, at[1:])][:len(present)],
                                      pa.binary()),
                    "held": pa.array([_packed(held[i]) for i in np.split(order, at[1:])][:len(present)],
                                     pa.binary())})
    return rows


def _slices(run: int, pairs: np.ndarray):
    """One entry for each first id of a sorted run: the id, the run and the id's places there."""
    first = pairs >> 32
    cuts = np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), len(first))
    return zip(first[cuts[:-1]].tolist(), [run] * len(cuts), cuts[:-1].tolist(), cuts[1:].tolist())


def _count_part(table: pa.Table) -> pa.Table:
    """Merges one part's runs; each gets its pairs' counts back, doubled, plus 1 for the highest."""
    pairs = [_unpacked(b, "i8") for b in table.column("pairs").to_pylist()]
    held = [_unpacked(b, "u4") for b in table.column("held").to_pylist()]
    counts = [np.zeros(len(p), np.int64) for p in pairs]
    merged = merge(*(_slices(i, p) for i, p in enumerate(pairs)))
    for _, same in groupby(merged, itemgetter(0)):
        places = [s[1:] for s in same]
        _, pair = np.unique(np.concatenate([pairs[r][a:b] for r, a, b in places]), return_inverse=True)
        count = np.bincount(pair, np.concatenate([held[r][a:b] for r, a, b in places])).astype(np.int64)
        back, at = (count * 2 + (count == count.max()))[pair], 0
        for r, a, b in places:
            counts[r][a:b] = back[at:at + b - a]
            at += b - a
    return pa.table({"run": table.column("run"), "part": table.column("part"),
                     "counts": pa.array([_packed(c) for c in counts], pa.binary())})


def _doc_rows(parts: int):
    def rows(batches):
        for batch in batches:
            for docs, blobs, *held in zip(*(batch.column(n) for n in (
                    "docs", "counts", "pairs", "held", "docs_of_pairs", "links"))):
                pairs = _unpacked(held[0].as_py(), "i8")
                holders, doc, links = (_unpacked(h.as_py(), "u4") for h in held[1:])
                count, part = np.zeros(len(pairs), np.int64), _part(pairs, parts)
                for blob in blobs.as_py() or ():
                    count[part == blob["part"]] = _unpacked(blob["counts"], "i8")
                count = np.repeat(count, holders)
                rows = docs.values
                best = np.bincount(doc, links * (count & 1), len(rows))
                total = np.bincount(doc, links * (count >> 1), len(rows))
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array(best.astype(np.int64)), pa.array(total.astype(np.int64))],
                    [f.name for f in rows.type] + ["n_best", "count_sum"])
    return rows


def align_tokens(docs: DataFrame, a_tokenizer: str | None = None, b_tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each document's tokens of two tokenizers lie over each other.

    Texts are encoded with a blank before them and without special tokens.  Per row: the id,
    tokens of either side (``n_a``, ``n_b``), ``n_groups`` between common ends, ``n_links``
    (overlapping pairs), ``n_best`` (links whose pair of ids is linked in as many documents as any
    pair with that first id), ``count_sum`` (over links, the documents that hold the pair) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no
    tokens: zeros and an empty digest.  Rows that repeat an id are documents of their own.
    ``a_tokenizer`` is a byte-level BPE file and ``b_tokenizer`` a sentencepiece model, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder of TOKENIZER_DIR.
    """
    a_path = a_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b_path = b_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), text_col)).otherwise("")
    runs = stored(docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
                  .mapInArrow(_run_rows(a_path, b_path), RUN), "aligned")
    parts = -(-(runs.agg(F.sum("n_pairs")).first()[0] or 0) // PAIRS_PER_PART) or 1
    counts = (runs.select("run", "pairs", "held")
              .mapInArrow(_dealt_rows(parts), "part long, run long, pairs binary, held binary")
              .groupBy("part").applyInArrow(_count_part, "run long, part long, counts binary")
              .groupBy("run").agg(F.collect_list(F.struct("part", "counts")).alias("counts")))
    return (runs.join(counts, "run", "left")
            .select("docs", "counts", "pairs", "held", "docs_of_pairs", "links")
            .mapInArrow(_doc_rows(parts), f"{DOC}, n_best long, count_sum long")
            .withColumnRenamed("id", id_col))
