"""Mines hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of integer vectors, so they are exact.  Fagin's threshold algorithm
finds the best ones: every dimension has a list of the candidates sorted by that component.  Rows
are met from the ends of all lists inwards and scored by random access.  An anchor's threshold is
the sum, over dimensions, of its component times the value last met in that list, at the upper end
where its component is positive and at the lower end where it is negative.  No row still unmet can
score higher, so an anchor is done once its threshold falls strictly below the k-th score of each of
its windows, or below the window itself.

Anchors of both signs share one walk, which reads both ends of the lists, so that a whole block
of anchors is scored by one matrix product.  Candidates are dealt over tasks in lists of bounded
size, and what the tasks find is merged by score.  This happens twice: first among rows of the
anchor's own label for its positives, then among all others in the windows that these give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

ROWS_PER_LIST = 32_000
ANCHORS_PER_BLOCK = 2_000

#: Rows that one step of the walk meets, and anchors scored together.
STEP = 2_048
BATCH = 256

EVERYTHING = (-2**62, 2**62)
FOUND = "anchor long, low long, high long, id long, score long"


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of every row of a with every row of b.

    Floating-point products are exact while all sums stay below 2**53; integer ones are slower.
    """
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if largest < 2**62:
        return a @ b.T
    raise OverflowError("a score does not fit a long")


class SortedLists:
    """Candidates of one length, with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        n, size = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
        # How far from an end of some list a row is met first, whichever list that is.
        depth = np.minimum(place, n - 1 - place).min(axis=1, initial=n)
        walk = np.lexsort((ids, depth))
        self.ids, self.labels, self.vectors, self.depth = (x[walk] for x in (ids, labels, vectors, depth))

    def thresholds(self, anchors: np.ndarray, met: int) -> np.ndarray:
        """The highest score that a row after the first ``met`` ones can reach with each anchor."""
        if met == len(self.ids):
            return np.full(len(anchors), EVERYTHING[0])
        upper, lower = self.values[len(self.ids) - 1 - self.depth[met]], self.values[self.depth[met]]
        return (_products(np.maximum(anchors, 0), upper[None]) + _products(np.minimum(anchors, 0), lower[None]))[:, 0]

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray,
             high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, ...]:
        """The k best rows with a score from ``low`` to ``high``, for every anchor and window.

        ``low`` and ``high`` have a row for each anchor and a column for each window.  Returns
        anchor, window, id and score; ties go to smaller ids.
        """
        anchors, windows = low.shape
        top_score = np.full((anchors, windows, k), EVERYTHING[0])
        top_id = np.zeros((anchors, windows, k), np.int64)
        active, met = np.arange(anchors), 0
        while len(active) and met < len(self.ids):
            rows = slice(met, met + STEP)
            met = min(met + STEP, len(self.ids))
            scores = _products(vectors[active], self.vectors[rows])
            fits = (labels[active, None] == self.labels[rows]) == same_label
            fits &= ids[active, None] != self.ids[rows]
            for w in range(windows):
                kth = top_score[active, w, -1]
                anchor, row = np.nonzero(fits & (scores <= high[active, w, None])
                                         & (scores >= np.maximum(low[active, w], kth)[:, None]))
                self._keep(top_score[:, w], top_id[:, w], active[anchor], scores[anchor, row],
                           self.ids[rows][row], k)
            limit = self.thresholds(vectors[active], met)[:, None]
            active = active[~((limit < top_score[active, :, -1]) | (limit < low[active])).all(axis=1)]
        anchor, window, rank = np.nonzero(top_score > EVERYTHING[0])
        return anchor, window, top_id[anchor, window, rank], top_score[anchor, window, rank]

    @staticmethod
    def _keep(top_score: np.ndarray, top_id: np.ndarray, anchor: np.ndarray, score: np.ndarray,
              row_id: np.ndarray, k: int) -> None:
        """Merges newly met rows into their anchors' k best."""
        touched = np.unique(anchor)
        old = np.repeat(touched, k)
        anchor = np.concatenate([old, anchor])
        score = np.concatenate([top_score[touched].ravel(), score])
        row_id = np.concatenate([top_id[touched].ravel(), row_id])
        order = np.lexsort((row_id, -score, anchor))
        first = np.searchsorted(anchor[order], touched)
        best = order[first[:, None] + np.arange(k)]
        top_score[touched], top_id[touched] = score[best], row_id[best]


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search_lists(k: int, same_label: bool):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            lists = SortedLists(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows))
            ids, labels, vectors = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), \
                _matrix(anchors)
            windows = anchors.column("windows").combine_chunks()
            # Anchors with fewer windows than others get empty ones.
            sizes = windows.value_lengths().to_numpy()
            low = np.full((len(ids), int(sizes.max())), EVERYTHING[1])
            high = np.full(low.shape, EVERYTHING[0])
            at = np.arange(low.shape[1]) < sizes[:, None]
            low[at], high[at] = (windows.flatten().field(i).to_numpy() for i in (0, 1))
            for a in range(0, len(ids), BATCH):
                b = slice(a, a + BATCH)
                anchor, window, row_id, score = lists.best(ids[b], labels[b], vectors[b], low[b], high[b],
                                                           k, same_label)
                found.append(np.stack([ids[b][anchor], low[b][anchor, window], high[b][anchor, window],
                                       row_id, score]))
        return pa.table([pa.array(c) for c in np.concatenate(found, axis=1)],
                        names=["anchor", "low", "high", "id", "score"])
    return search


def _best(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Each window's k best rows: anchor, low, high, id, score and rank."""
    lists = -(-rows.count() // ROWS_PER_LIST) or 1
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    dealt = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    # Only rows of one label can be positives, so each label has lists of its own for them.
    group = F.col("label") if same_label else F.lit(0)
    keys = ("size", "group", "list", "block")
    rows = rows.select("*", group.alias("group"), dealt(lists, "list"), every(blocks, "block"))
    # The anchors are rows of the same table; new column identities tell Spark the two apart.
    anchors = anchors.toDF(*anchors.columns).select("*", group.alias("group"), dealt(blocks, "block"), every(lists, "list"))
    found = (rows.groupBy(*keys).cogroup(anchors.groupBy(*keys))
             .applyInArrow(_search_lists(k, same_label), FOUND))
    order = Window.partitionBy("anchor", "low", "high").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows of another label that score from ``lowest`` to ``highest`` percent of a positive's score.

    ``anchors`` is a condition on the rows of ``vectors``.  Components are multiplied by ``scale``
    and rounded down; a row's score is its inner product with the anchor.  An anchor's positives are
    the first ``positives`` other rows of its label.  For each of them the first ``negatives`` rows
    in its window are returned: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Higher scores come first, then smaller ids.

    Rows with a null label or a vector that is null or holds a null or non-finite component take no
    part.  Of rows that repeat an id only the smallest by label and vector counts.  Only vectors of
    equal length are compared.  A score beyond a long fails the job.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("row.vector", lambda x: F.floor(x * scale).cast("long"))
    chosen = anchors.alias("chosen")
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"), chosen)
            .filter(F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "chosen")).alias("row"))
            .select("id", "row.label", whole.alias("vector"), F.size("row.vector").alias("size"), "row.chosen"), "vectors")
    asked = rows.filter("chosen").drop("chosen")
    rows = rows.drop("chosen")
    window = lambda low, high: F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))
    near = _best(rows, asked.withColumn("windows", F.array(window(*EVERYTHING))), positives, True)
    # From lowest to highest percent, as whole scores; nothing lies between them below zero.
    score = F.col("score")
    near = near.select("anchor", F.col("id").alias("positive_id"), score.alias("positive_score"),
                       F.ceil(score * lowest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
                       F.floor(score * highest / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"))
    windows = (near.filter("low <= high").groupBy(F.col("anchor").alias("id"))
               .agg(F.collect_set(F.struct("low", "high")).alias("windows")))
    found = _best(rows, asked.join(windows, "id"), negatives, False)
    return (near.join(found, ["anchor", "low", "high"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
