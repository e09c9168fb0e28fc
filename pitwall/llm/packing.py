"""Packs tokenised documents into training sequences of a fixed size.

Bounded-space online best fit: pieces arrive one by one and each goes to the open sequence
with the least free space that still holds it.  A bitset has one bit per free space that some
open sequence has, so the best fit is its lowest set bit from the piece's length on.  Only a
fixed number of sequences is open; when one more is needed, the fullest closes first.

Pieces are packed by several tasks side by side, each with sequences of its own, after a
shuffle that carries lengths and digests but no text.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.encode import encoder
from pitwall.llm.tables import stored

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
OPEN_SEQUENCES = 2048
PIECES_PER_TASK = 400_000


def _piece_rows(path: str, size: int, end_id: int):
    def rows(batches):
        for batch in batches:
            for first, last, ids, bounds in encoder(path).chunks(batch.column(1)):
                lengths = np.diff(bounds) + 1
                pieces = -(-lengths // size)
                owner = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]
                # Only the first piece may be shorter, so later ones start a whole number of
                # sizes before the end.
                start = np.maximum(lengths[owner] - (pieces[owner] - piece) * size, 0)
                stop = lengths[owner] - (pieces[owner] - piece - 1) * size
                whole = np.insert(ids, bounds[1:], end_id).astype("<u4")
                at = (bounds[:-1] + np.arange(last - first))[owner]
                crc = [zlib.crc32(whole[a:b]) for a, b in zip(at + start, at + stop)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(owner)),
                     pa.array(piece.astype(np.int32)), pa.array(start), pa.array(stop - start),
                     pa.array(np.array(crc, np.int64))],
                    ["id", "piece", "start", "length", "ids_crc32"])
    return rows


class BestFit:
    """Open sequences by their free space."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset there."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            found = self._take(space)
        else:
            space, found = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(found)
            self.free |= 1 << left
            self.open += 1
        return found, self.size - space


def _pack_rows(size: int, most_open: int):
    def rows(batches):
        packer, base = BestFit(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch.column("length").to_pylist()]
            columns = [batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array([base + s for s, _ in places], pa.int64()),
                        pa.array([o for _, o in places], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length",
                                                       "ids_crc32", "sequence_id", "offset"])
    return rows


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
         text_col: str = "text", size: int = 1024, end_id: int = 2,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Places every document, followed by ``end_id``, in sequences of at most ``size`` tokens.

    One row per piece: id, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and ``offset``.
    Documents longer than ``size`` are cut, with a shorter piece first.  A null or empty text is
    one piece that holds ``end_id`` alone; rows that repeat an id are packed one by one.
    ``tokenizer`` names a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder
    of the environment variable TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                F.col(text_col).alias("text"))
                    .mapInArrow(_piece_rows(path, size, end_id), PIECES), "pieces")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    # Best fit over few open sequences needs long and short pieces mixed: the order is by hash.
    return (pieces.withColumn("order", F.xxhash64("id", "piece"))
            .repartition(tasks, "order").sortWithinPartitions("order", "id", "piece", "length")
            .mapInArrow(_pack_rows(size, most_open), PIECES + ", sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
