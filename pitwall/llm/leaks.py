"""Finds documents that hold benchmark items, word for word or paraphrased.

Latent semantic retrieval: short overlapping passages of all documents are weighted by TF-IDF
over hashed words and compared with the items in a space of few dimensions.  The space comes
from a randomised singular value decomposition that all passages take part in: every task
multiplies its passages with the same random matrix, the products are summed by Spark, and the
driver decomposes a matrix whose size does not depend on the data.  Passages near an item are
candidates.  A short item fills little of a passage, which then need not be near; so passages that
hold several of an item's rarest words, or its answer, are candidates too.  Every copy that matches
must hold them, since it lacks few of the item's words.  For all candidates the longest common subsequence with the item decides, together with
whether the item's answer occurs: a text that holds the answer may stray further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import PUNCTUATION, Words, split_words, text_chunks

#: Hashed words that span the term space, and dimensions of the latent space.
TERMS = 1024
DIMENSIONS = 64
#: A passage is two neighbouring blocks of this many words.
BLOCK = 24
#: Items compared with the corpus at once; more are taken in turns.
ITEMS_AT_ONCE = 4_000
#: Text whose term counts are held at once; a longer document is still handled whole.
PIECE_BYTES = 250_000
NEAR = 0.28
SHORTEST_ITEM = 8
#: Rare words of an item that a place must have to be compared, and the shortest answer looked up.
RARE_WORDS = 4
LONG_ANSWER = 4


def _blocks(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term counts of every block of words, each block's document and first word."""
    counts = -(-np.diff(w.offsets) // BLOCK)
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    first = w.offsets[:-1][owner] + number * BLOCK
    place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(w.hashes))))
    term = (w.hashes % np.uint64(TERMS)).astype(np.int64)
    table = np.bincount(place * TERMS + term, minlength=len(first) * TERMS)
    return table.reshape(-1, TERMS).astype(np.float32), owner, first


def _test_matrix() -> np.ndarray:
    return np.random.default_rng(1).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)


def _pieces(texts: pa.Array):
    for first, last, data, offsets in text_chunks(texts, PIECE_BYTES):
        yield first, last, split_words(data, offsets, lower=True, separators=PUNCTUATION)


def _sketch_rows(batches):
    """Per task: the passages' products with the random matrix, and in how many each term is."""
    test, total = _test_matrix(), np.zeros((TERMS, DIMENSIONS + 1))
    blocks = 0
    for batch in batches:
        for _, _, w in _pieces(batch.column(0)):
            counts, _, _ = _blocks(w)
            total[:, :-1] += counts.T @ (counts @ test)
            total[:, -1] += np.count_nonzero(counts, axis=0)
            blocks += len(counts)
    # Sums of all tasks meet by term; term -1 carries the number of blocks.
    rows = np.vstack([total, np.full(DIMENSIONS + 1, blocks)])
    yield pa.RecordBatch.from_arrays(
        [pa.array([*range(TERMS), -1], pa.int32()), *map(pa.array, rows.T)],
        ["term", *(f"c{i}" for i in range(DIMENSIONS + 1))])


def latent_space(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Maps term counts to latent coordinates, from the one text column of all documents.

    Also returns each term's weight, which is high for rare ones.
    """
    names = [f"c{i}" for i in range(DIMENSIONS + 1)]
    rows = (texts.mapInArrow(_sketch_rows, "term int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).collect())
    sums = {r.term: r[1:] for r in rows}
    if not sums or not sums[-1][0]:
        return np.zeros((TERMS, DIMENSIONS), np.float32), np.ones(TERMS)
    sketch = np.array([sums[t] for t in range(TERMS)])
    weight = np.maximum(np.log((1 + sums[-1][0]) / (1 + sketch[:, -1])), 0.05)
    sample = weight[:, None] * sketch[:, :-1]
    core = _test_matrix().T.astype(float) @ sketch[:, :-1]
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    # Directions that rounding made up would count like all others.
    good = values > values.max() * 1e-6
    left, scale, _ = np.linalg.svd(sample @ (vectors[:, good] / np.sqrt(values[good])),
                                   full_matrices=False)
    good = scale > scale.max() * 1e-3
    # Every direction counts alike; otherwise language would outweigh content.
    return (weight[:, None] * left[:, good] / scale[good]).astype(np.float32), weight


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b:
        hit = row & where.get(word, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _holds(part: list[int], whole: list[int]) -> bool:
    n = len(part)
    return any(whole[i:i + n] == part for i in range(len(whole) - n + 1))


class _Places:
    """Finds places in texts that may hold a copy of an item, by the words every copy must have."""

    def __init__(self, known: list[list[int]], answer: list[list[int]], weight: np.ndarray,
                 vocabulary: np.ndarray, exact: float, loose: float):
        rarity = lambda words: weight[(np.array(words, np.uint64) % np.uint64(TERMS)).astype(np.int64)]
        rare, phrase = [], []
        self.hits = np.ones(len(known), np.int64)
        self.span = np.array([2 * len(k) for k in known])
        self.answer, self.anchor = answer, np.zeros(len(known), np.int64)
        for i, words in enumerate(known):
            if not words:
                continue
            # A short answer is everywhere; then a copy is found by the smaller share it needs.
            by_answer = len(answer[i]) >= LONG_ANSWER
            needed = max(1, int(np.ceil((exact if by_answer else min(exact, loose)) * len(words) - 1e-9)))
            self.hits[i] = min(RARE_WORDS, needed)
            # A copy lacks at most len(words) - needed words, so it has this many of the rarest.
            first = np.argsort(-rarity(words), kind="stable")[:len(words) - needed + self.hits[i]]
            rare += [(words[j], i) for j in first]
            if by_answer:
                self.anchor[i] = np.argmax(rarity(answer[i]))
                phrase.append((answer[i][self.anchor[i]], i))
        self.rare, self.phrase = (self._table(t, vocabulary) for t in (rare, phrase))

    @staticmethod
    def _table(pairs: list[tuple[int, int]], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of each word of the vocabulary: where they begin, and the items."""
        word = np.searchsorted(vocabulary, np.array([w for w, _ in pairs], np.uint64))
        both = np.unique(np.stack([word, np.array([i for _, i in pairs], np.int64)], axis=1), axis=0)
        return np.searchsorted(both[:, 0], np.arange(len(vocabulary) + 2)), both[:, 1]

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, items = table
        n = np.diff(first)[at]
        place = np.flatnonzero(n)
        n = n[place]
        skipped = np.repeat(first[at[place]] - (np.cumsum(n) - n), n)
        return np.repeat(place, n), items[skipped + np.arange(len(skipped))]

    def find(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and items, from the words' hashes and their places in the vocabulary."""
        place, item = self._look_up(self.rare, at)
        item, place = np.divmod(np.sort(item * len(at) + place), len(at))
        last = np.minimum(np.arange(len(item)) + self.hits[item] - 1, len(item) - 1)
        near = (item[last] == item) & (place[last] - place <= self.span[item])
        spot, asked = self._look_up(self.phrase, at)
        begin, word = spot - self.anchor[asked], 0
        sizes = np.array([len(a) for a in self.answer])
        whole = [(begin[:0], asked[:0])]
        while len(begin):
            done = sizes[asked] == word
            whole.append((begin[done], asked[done]))
            begin, asked = begin[~done], asked[~done]
            want = np.array([self.answer[i][word] for i in asked], np.uint64)
            there = begin + word
            same = (begin >= 0) & (there < len(at)) & (hashes[np.clip(there, 0, len(at) - 1)] == want)
            begin, asked, word = begin[same], asked[same], word + 1
        return (np.concatenate([place[near], *(b for b, _ in whole)]),
                np.concatenate([item[near], *(i for _, i in whole)]))


def _match_rows(items: list[tuple[int, str, str | None]], space: np.ndarray, weight: np.ndarray,
                exact: float, loose: float):
    """Pairs of document and item, with the share of the item's words in common order."""
    def words_of(texts):
        data = np.frombuffer("\n".join(texts).encode(), np.uint8)
        ends = np.cumsum([len(t.encode()) + 1 for t in texts])
        return split_words(data, np.minimum(np.append(0, ends), len(data)), True, PUNCTUATION)

    def rows(batches):
        asked = words_of([t for _, t, _ in items])
        answers = words_of([a or "" for _, _, a in items])
        cut = lambda w, i: w.hashes[w.offsets[i]:w.offsets[i + 1]]
        known = [cut(asked, i).tolist() for i in range(len(items))]
        answer = [cut(answers, i).tolist() or known[i][-5:] for i in range(len(items))]
        terms = np.stack([np.bincount((cut(asked, i) % np.uint64(TERMS)).astype(np.int64),
                                      minlength=TERMS) for i in range(len(items))])
        target = _unit(terms.astype(np.float32) @ space).T
        vocabulary = np.unique(np.append(asked.hashes, answers.hashes))
        # What each word tells of an item: much if few items have it, in all 1 per item.
        tells = np.zeros((len(items), len(vocabulary) + 1), np.float32)
        for i in range(len(items)):
            tells[i, np.searchsorted(vocabulary, cut(asked, i))] = 1
        tells *= np.log(1 + len(items) / np.maximum(tells.sum(axis=0), 1))
        tells /= tells.sum(axis=1, keepdims=True)
        lengths = np.array([len(k) for k in known])
        places = _Places(known, answer, weight, vocabulary, exact, loose)
        for batch in batches:
            found: dict[tuple[int, int], float] = {}
            for first, _, w in _pieces(batch.column(1)):
                counts, owner, start = _blocks(w)
                if not len(owner):
                    continue
                place = counts @ space
                pair = place.copy()
                pair[:-1] += place[1:] * (owner[1:] == owner[:-1])[:, None]
                block, item = np.nonzero(_unit(pair) @ target >= NEAR)
                # Words of the passage that the item has too, before any sequence is compared.
                at = np.minimum(np.searchsorted(vocabulary, w.hashes), len(vocabulary) - 1)
                at = np.where(vocabulary[at] == w.hashes, at, len(vocabulary))
                end = np.minimum(start[block] + 2 * BLOCK, w.offsets[owner[block] + 1])
                words = np.minimum(start[block][:, None] + np.arange(2 * BLOCK), len(at) - 1)
                told = (tells[item[:, None], at[words]] * (words < end[:, None])).sum(axis=1)
                # The best passage has at least one and a half blocks of a long item.
                likely = told >= 0.7 * loose * np.minimum(1, 1.5 * BLOCK / lengths[item])
                spot, copied = places.find(w.hashes, at)
                holds = np.searchsorted(start, spot, "right") - 1
                # A copy with added words may begin in the block before.
                before = np.maximum(holds - 1, 0)
                before = np.where(owner[before] == owner[holds], before, holds)
                pairs = np.unique(np.concatenate([block[likely] * len(items) + item[likely],
                                                  holds * len(items) + copied,
                                                  before * len(items) + copied]))
                for b, i in zip(*(x.tolist() for x in np.divmod(pairs, len(items)))):
                    doc = int(owner[b])
                    low = max(int(start[b]) - lengths[i], w.offsets[doc])
                    high = min(int(start[b]) + 2 * BLOCK + lengths[i], w.offsets[doc + 1])
                    text = w.hashes[low:high].tolist()
                    share = common_length(known[i], text) / lengths[i]
                    if share >= exact or share >= loose and _holds(answer[i], text):
                        key = first + doc, i
                        found[key] = max(share, found.get(key, 0.0))
            docs = batch.column(0).take(pa.array([d for d, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array([items[i][0] for _, i in found], pa.int64()),
                 pa.array(list(found.values()), pa.float64())], ["id", "item_id", "share"])
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               exact: float = 0.75, loose: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: id, ``item_id`` and ``share``.

    ``share`` is the part of the item's words that the text has in the same order.  A document
    matches from ``exact`` on, or from ``loose`` on if it also has the item's answer: the column
    ``answer`` of ``benchmark`` if there is one, else the item's last five words.  Items of fewer
    than 8 words are too common to tell a leak and match nothing, as do null and empty texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = (benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
             .filter(F.size(F.split(F.trim("text"), r"\s+")) >= SHORTEST_ITEM).distinct())
    turns = -(-items.count() // ITEMS_AT_ONCE)
    space, weight = latent_space(texts.select("text")) if turns else (None, None)
    found = docs.sparkSession.createDataFrame([], "id long, item_id long, share double")
    for turn in range(turns):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        if own:
            found = found.unionAll(texts.mapInArrow(
                _match_rows([tuple(r) for r in own], space, weight, exact, loose),
                "id long, item_id long, share double"))
    return (found.groupBy("id", "item_id").agg(F.max("share").alias("share"))
            .withColumnRenamed("id", id_col))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col].cast("long") == leaks["_leak"], "left_anti")
