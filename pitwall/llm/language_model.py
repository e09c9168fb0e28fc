"""Scores texts with a log-bilinear language model.

The model predicts a class for every token from the two classes before it: frequent words, the
end of a text, and common word endings are classes of their own, all other words share one.
Each class has a vector as context and one as prediction; their product gives the score of a
class in a context.  Training is noise-contrastive: the model learns to tell the corpus's class
triples from classes drawn at random, so that no step sums over all classes.  The triples are
counted over all training texts.  Once trained, matrix products over all pairs of contexts
normalise the scores to probabilities.  Within its class a word has its smoothed share, so the
probabilities of all known words and one unknown word per class add up to 1.

Words are counted over all training texts.  Those that make up at least a millionth of all
tokens, a million at most, are sent to every task; the counts of rarer ones are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored
from pitwall.llm.words import Words, signed, word_chunks, word_hash

FREQUENT_WORDS = 78
ENDINGS = 48
#: Classes: frequent words, endings, other words, and the end of a text.
CLASSES = FREQUENT_WORDS + ENDINGS + 2
OTHER, END = CLASSES - 2, CLASSES - 1
#: The end's number among the words; it holds a blank, so no word has it.
END_WORD = word_hash(b"end of text")
SHARE_SENT = 1e-6
SMOOTHING = 0.1


class Classes(NamedTuple):
    """Frequent words by hash, and common endings, each with its class."""

    words: np.ndarray
    word_class: np.ndarray
    endings: np.ndarray


def _tokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with an end behind each text: hashes, last two bytes, and texts' bounds."""
    before = w.data[np.maximum(w.ends - 2, w.starts)].astype(np.int64)
    ending = before * 256 + w.data[w.ends - 1]
    return (np.insert(w.hashes, w.offsets[1:], np.uint64(END_WORD)), np.insert(ending, w.offsets[1:], -1),
            w.offsets + np.arange(len(w.offsets)))


def _look_up(table: np.ndarray, values: np.ndarray, found: np.ndarray, missing) -> np.ndarray:
    """``found`` of each value's place in the sorted table."""
    if not len(table):
        return np.full(len(values), missing)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, found[at], missing)


def _classes(known: Classes, words: np.ndarray, ending: np.ndarray) -> np.ndarray:
    by_ending = known.endings[ending]
    by_ending[words == np.uint64(END_WORD)] = END
    own = _look_up(known.words, words, known.word_class, -1)
    return np.where(own >= 0, own, by_ending)


def _count_rows(batches):
    for batch in batches:
        for _, _, w in word_chunks(batch.column(0), lower=True):
            words, ending, _ = _tokens(w)
            kinds, at, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(kinds)), pa.array(ending[at], pa.int32()),
                                              pa.array(n)], ["word", "ending", "n"])


def _triple_rows(known: Classes):
    def rows(batches):
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for _, _, w in word_chunks(batch.column(0), lower=True):
                words, ending, _ = _tokens(w)
                total += np.bincount(_codes(_classes(known, words, ending)), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])],
                                         ["code", "n"])
    return rows


def _codes(c: np.ndarray) -> np.ndarray:
    """Each token's class with the two before it, as one number; a text starts after an end."""
    one = np.append(END, c[:-1])
    two = np.where(one == END, END, np.append(END, one[:-1]))
    return (two * CLASSES + one) * CLASSES + c


def train(codes: np.ndarray, counts: np.ndarray, size: int = 32, steps: int = 400, batch: int = 4096,
          noise: int = 10, rate: float = 0.02) -> np.ndarray:
    """Natural log-probabilities of every class after every pair, by noise-contrastive estimation."""
    rng = np.random.default_rng(3)
    unigram = np.bincount(codes % CLASSES, counts, CLASSES) + 1.0
    unigram /= unigram.sum()
    # Two context matrices, the predictions, and their biases, which start at the noise.
    model = [rng.normal(0, 0.1, (CLASSES, size)) for _ in range(3)] + [np.log(unigram)[:, None]]
    mean, spread = ([np.zeros_like(p) for p in model] for _ in range(2))
    share, of_noise = np.cumsum(counts) / counts.sum(), np.cumsum(unigram)
    base = np.log(noise * unigram)
    one_hot = np.eye(CLASSES)
    for step in range(1, steps + 1):
        code = codes[np.minimum(np.searchsorted(share, rng.random(batch)), len(codes) - 1)]
        two, one, word = code // CLASSES ** 2, code // CLASSES % CLASSES, code % CLASSES
        drawn = np.minimum(np.searchsorted(of_noise, rng.random((batch, noise))), CLASSES - 1)
        context = model[0][one] + model[1][two]
        scores = context @ model[2].T + model[3].T - base
        # How much each class of each example is off: data should score 1, noise 0.
        chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        times = np.bincount((np.arange(batch)[:, None] * CLASSES + drawn).ravel(),
                            minlength=batch * CLASSES).reshape(batch, CLASSES)
        off = -chance * times
        off[np.arange(batch), word] += 1 - chance[np.arange(batch), word]
        back = off @ model[2]
        slopes = [one_hot[one].T @ back, one_hot[two].T @ back, off.T @ context, off.sum(axis=0)[:, None]]
        for p, m, s, g in zip(model, mean, spread, slopes):
            g = g / batch
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p += (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                  / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8))
    pairs = (model[1][:, None] + model[0][None]).reshape(-1, size)
    scores = pairs @ model[2].T + model[3].T
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))).ravel()


class Model(NamedTuple):
    """A trained model: classes, log10 tables, and the counts of all but rare words."""

    classes: Classes
    table: np.ndarray
    class_total: np.ndarray
    tokens: int
    kinds: int
    words: np.ndarray
    counts: np.ndarray
    all_counts: DataFrame

    def base_total(self) -> float:
        return self.tokens + SMOOTHING * (self.kinds + 1)


def fit(texts: DataFrame) -> Model:
    """Learns from every row of the one text column."""
    counts = stored(texts.mapInArrow(_count_rows, "word long, ending int, n long").groupBy("word")
                    .agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    end = int(signed(np.array([END_WORD], np.uint64))[0])
    words = counts.filter(F.col("word") != end)
    top = np.array([r.word for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()],
                   np.int64).view(np.uint64)
    common = (words.groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending")
              .limit(ENDINGS).collect())
    endings = np.full(1 << 16, OTHER)
    endings[[r.ending for r in common]] = FREQUENT_WORDS + np.arange(len(common))
    classes = Classes(np.sort(top), np.arange(len(top)), endings)
    triples = (texts.mapInArrow(_triple_rows(classes), "code int, n long").groupBy("code")
               .agg(F.sum("n").alias("n")).toArrow())
    codes, n = (triples.column(c).to_numpy().astype(np.int64) for c in ("code", "n"))
    table = train(codes, n) if len(codes) else np.full(CLASSES ** 3, -np.log(CLASSES))
    sent = counts.filter(F.col("n") >= max(1.0, SHARE_SENT * total.n)).select("word", "n").toArrow()
    known = sent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(known)
    # Kinds and tokens of each shared class, without the frequent words.
    rest = counts.filter(~F.col("word").isin([*map(int, top.view(np.int64)), end]))
    class_total = np.full(CLASSES, SMOOTHING)
    for r in rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        class_total[endings[r.ending]] += r.n + SMOOTHING * r.kinds
    return Model(classes, (table / np.log(10)).astype(np.float32), class_total, total.n, total.kinds,
                 known[order], sent.column("n").to_numpy()[order], counts)


def _score_rows(m: Model, rare: bool):
    """Per text what the known words give, or with ``rare`` the words whose count is missing."""
    alone = np.ones(CLASSES, bool)
    alone[FREQUENT_WORDS:END] = False

    def rows(batches):
        for batch in batches:
            for first, last, w in word_chunks(batch.column(1), lower=True):
                words, ending, bounds = _tokens(w)
                c = _classes(m.classes, words, ending)
                n = _look_up(m.words, words, m.counts, 0)
                owner = np.repeat(np.arange(last - first), np.diff(bounds))
                ids = batch.column(0).slice(first, last - first)
                row = _row_keys(w)
                if rare:
                    at = np.flatnonzero(n == 0)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(owner[at])), pa.array(row[owner[at]]),
                         pa.array(signed(words[at])), pa.array(np.log10(m.class_total[c[at]]))],
                        ["id", "row", "word", "of_class"])
                    continue
                seen = n > 0
                share = np.where(alone[c] | ~seen, 0.0, np.log10((n + SMOOTHING) / m.class_total[c]))
                base = np.where(seen, np.log10((n + SMOOTHING) / m.base_total()), 0.0)
                add = lambda x: np.bincount(owner, x, last - first)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(row), pa.array(np.diff(bounds)), pa.array(add(seen).astype(np.int64)),
                     pa.array(add(base)), pa.array(add(m.table[_codes(c)] + share))],
                    ["id", "row", "n_tokens", "n_known", "base_score", "score"])
    return rows


def _row_keys(w: Words) -> np.ndarray:
    """A number per text that tells apart rows with the same id."""
    total = np.append(np.uint64(0), np.cumsum(w.hashes * (np.arange(len(w.hashes)) % 2 + 1).astype(
        np.uint64), dtype=np.uint64))
    return signed(total[w.offsets[1:]] - total[w.offsets[:-1]])


def score(docs: DataFrame, m: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text and its end.

    Returns the id, ``n_tokens`` and ``n_known`` (tokens, and those met in training; an end
    counts as one), ``train_tokens``, ``base_score`` (by smoothed word counts alone) and
    ``score`` (by the model).  Letters A to Z count as a to z; null texts as empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sent = m._replace(all_counts=None)
    known = texts.mapInArrow(_score_rows(sent, False), "id long, row long, n_tokens long, n_known long, "
                                                    "base_score double, score double")
    n = F.coalesce("n", F.lit(0))
    rare = (texts.mapInArrow(_score_rows(sent, True), "id long, row long, word long, of_class double")
            .join(m.all_counts.select("word", "n"), "word", "left").groupBy("id", "row")
            .agg(F.count("n").alias("more_known"), F.count("*").alias("rare"),
                 F.sum(F.log10(n + SMOOTHING)).alias("weight"), F.sum("of_class").alias("of_class")))
    # Rows that repeat id and text were summed up together.
    copies = known.groupBy("id", "row").agg(F.count("*").alias("copies"))
    part = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))
    base = float(np.log10(max(m.base_total(), SMOOTHING)))
    return (known.join(rare.join(copies, ["id", "row"]), ["id", "row"], "left")
            .select(F.col("id").alias(id_col), "n_tokens",
                    (F.col("n_known") + part("more_known").cast("long")).alias("n_known"),
                    F.lit(m.tokens).cast("long").alias("train_tokens"),
                    (F.col("base_score") + part("weight") - part("rare") * base).alias("base_score"),
                    (F.col("score") + part("weight") - part("of_class")).alias("score")))
