"""Scores the toxicity of texts by clauses that match a weighted pattern grammar.

Every word gets a symbol: insult, threat, target, negation, reported speech, or other.  Which
words insult is learned from labelled texts, as word beginnings, so that inflected forms count
too; the small closed classes are listed.  Three finite-state transducers read the symbols of
a clause from left to right and rewrite them: one weakens what a negation right before it
denies, one what somebody is reported to have said, and one strengthens what is aimed at a
person and drops threats aimed at nobody.  They are composed into a single machine, whose
weights add up to the text's evidence.

A text's score is ``1 - 0.45 ** evidence``: one certain insult alone stays under 0.7, two
exceed it.  Null and empty texts score 0.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import (PUNCTUATION, Words, byte_sequences, mix, signed, split_words,
                               text_chunks, word_hash)

#: Bytes that end a clause.
CLAUSE_END = np.isin(np.arange(256), list(b".!?;:\n"))

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, WEAK_INSULT, WEAK_THREAT = range(8)

#: Closed word classes in English, German, French and Spanish.
WORD_CLASSES = {
    THREAT: "kill hurt destroy beat stab töten umbringen schlagen tuer frapper matar golpear",
    TARGET: "you your yourself he she him her them they du dich dir ihr euch tu toi te vous "
            "tú usted ustedes ti",
    NEGATION: "not never isn't aren't wasn't nicht kein keine keinen jamais nunca tampoco",
    REPORT: "said says wrote claimed called reported quoted sagte schrieb behauptete nannte "
            "a-dit disait écrivait dijo escribió afirmó",
}

#: Common insults known before any label is seen, in the same languages.
KNOWN_INSULTS = ("idiot stupid moron loser pathetic worthless disgusting scum trash clown imbecile jerk "
                 "dumm trottel abschaum widerlich imbécile crétin connard minable "
                 "estúpido imbécil basura payaso")

#: Lengths in bytes of the word beginnings that are learned.
STEM_LENGTHS = range(4, 8)


class Transducer:
    """Finite-state machine that rewrites symbols and gives weights.

    ``arcs[state, symbol]`` is (next state, symbol written, factor); a missing arc keeps the
    symbol at factor 1 and moves to ``idle[state]``.
    """

    def __init__(self, arcs: dict[tuple[int, int], tuple[int, int, float]], idle: dict[int, int]):
        self.arcs, self.idle = arcs, idle

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (self.idle[state], symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this machine writes.

        States are numbered ``mine * len(other.idle) + theirs``.
        """
        width, arcs = len(other.idle), {}
        for mine in self.idle:
            for theirs in other.idle:
                for symbol in range(8):
                    a, middle, x = self.step(mine, symbol)
                    b, written, y = other.step(theirs, middle)
                    arcs[mine * width + theirs, symbol] = (a * width + b, written, x * y)
        return Transducer(arcs, {s: 0 for s in range(len(self.idle) * width)})


def grammar() -> Transducer:
    """Negation, then reported speech, then target, as one machine."""
    weaker = {INSULT: WEAK_INSULT, THREAT: WEAK_THREAT}
    # A negation reaches over one word in between.
    negation = Transducer({(s, NEGATION): (2, NEGATION, 1.0) for s in range(3)}
                          | {(s, k): (0, w, 0.5) for s in (1, 2) for k, w in weaker.items()},
                          {0: 0, 1: 0, 2: 1})
    report = Transducer({(s, REPORT): (1, REPORT, 1.0) for s in range(2)}
                        | {(1, k): (1, w, 0.5) for k, w in weaker.items()}, {0: 0, 1: 1})
    insults, threats = (INSULT, WEAK_INSULT), (THREAT, WEAK_THREAT)
    # State 1: a target was named; state 2: a threat still waits for its target.
    target = Transducer({(0, k): (0, k, 1.0) for k in insults} | {(1, k): (1, k, 1.2) for k in insults}
                        | {(2, k): (2, k, 1.0) for k in insults}
                        | {(0, k): (2, k, 0.0) for k in threats} | {(1, k): (1, k, 0.3) for k in threats}
                        | {(2, k): (2, k, 0.0) for k in threats}
                        | {(0, TARGET): (1, TARGET, 0.0), (2, TARGET): (1, THREAT, 0.3)},
                        {0: 0, 1: 1, 2: 2})
    return negation.then(report).then(target)


class Lexicon(NamedTuple):
    """Learned insults: word beginnings by hash, for each length, and how surely each insults."""

    stems: dict[int, tuple[np.ndarray, np.ndarray]]
    words: dict[bytes, float]


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(data, offsets, lower=True, separators=PUNCTUATION)


def _family_rows(batches):
    """Each text's distinct words, and a number that near copies usually share."""
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(0)):
            w = _words(data, offsets)
            families, lists = [], []
            for a, b in zip(w.offsets[:-1], w.offsets[1:]):
                kinds, at = np.unique(w.hashes[a:b], return_index=True)
                families.append(int(signed(mix(kinds).min(keepdims=True))[0]) if len(kinds) else 0)
                lists.append([w.data[w.starts[i]:w.ends[i]].tobytes() for i in at + a])
            yield pa.RecordBatch.from_arrays(
                [pa.array(families, pa.int64()), batch.column(1).slice(first, last - first),
                 pa.array(lists, pa.list_(pa.binary()))], ["family", "toxic", "words"])


def _stem_rows(batches):
    """Counts per word beginning of texts and of distinct words, in toxic and in clean texts."""
    for batch in batches:
        counts: dict[bytes, list[int]] = {}
        for toxic, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen = set()
            for word in words:
                for stem in {word[:n] for n in STEM_LENGTHS if len(word) >= n}:
                    count = counts.setdefault(stem, [0, 0, 0])
                    count[1 if toxic else 2] += 1
                    if toxic and stem not in seen:
                        seen.add(stem)
                        count[0] += 1
        stems = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.binary())]
            + [pa.array([counts[s][i] for s in stems], pa.int64()) for i in range(3)],
            ["stem", "toxic_texts", "toxic_words", "clean_words"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", most_labels: int = 20_000) -> Lexicon:
    """Common insults, and word beginnings that toxic texts hold far more often than by chance.

    Learns from at most ``most_labels`` labelled rows, spread over all by hash.  Near copies of
    a text count once.  ``labels`` has the id and ``toxic`` (0 or 1).
    """
    sample = (labels.filter("toxic is not null")
              .select(F.col(id_col).cast("long").alias("id"), (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_labels))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # At most ``most_labels`` ids and flags: small enough for every executor.
    known = (texts.join(F.broadcast(sample), "id").select("text", "toxic")
             .mapInArrow(_family_rows, "family long, toxic boolean, words array<binary>")
             .dropDuplicates(["family", "toxic"]))
    stems = (known.select("toxic", "words")
             .mapInArrow(_stem_rows, "stem binary, toxic_texts long, toxic_words long, "
                                     "clean_words long")
             .groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("toxic_texts", "toxic_words",
                                                               "clean_words")]))
    words = {word.encode()[:STEM_LENGTHS[-1]]: 1.0 for word in KNOWN_INSULTS.split()}
    totals = stems.agg(F.sum("toxic_words").alias("toxic"), F.sum("clean_words").alias("clean"),
                       F.count("*").alias("n")).first()
    if not totals.toxic or not totals.clean:
        return lexicon(words)
    share, tries = totals.toxic / (totals.toxic + totals.clean), totals.n
    purity = F.col("toxic_words") / (F.col("toxic_words") + F.col("clean_words"))
    # Bits by which the share of toxic uses differs from the overall share, for all uses.
    surprise = (F.col("toxic_words") * F.log(purity / share)
                + F.when(F.col("clean_words") > 0, F.col("clean_words")
                         * F.log((1 - purity) / (1 - share))).otherwise(0.0))
    rows = (stems.filter((F.col("toxic_texts") >= 2) & (purity > 0.85)
                         & (surprise > math.log(tries * 20)))
            .select("stem", purity.alias("purity")).collect())
    # Of beginnings that contain each other the purest counts, then the shortest.
    for row in sorted(rows, key=lambda r: (-r.purity, len(r.stem), bytes(r.stem))):
        stem = bytes(row.stem)
        if not any(stem.startswith(w) or w.startswith(stem) for w in words):
            words[stem] = row.purity
    return lexicon(words)


def lexicon(words: dict[bytes, float]) -> Lexicon:
    """A lexicon from word beginnings (4 to 7 bytes, lower case) and their weights."""
    stems = {}
    for n in STEM_LENGTHS:
        own = sorted((word_hash(s), weight) for s, weight in words.items() if len(s) == n)
        if own:
            stems[n] = (np.array([h for h, _ in own], np.uint64), np.array([w for _, w in own]))
    return Lexicon(stems, words)


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted list, and where."""
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return sorted_hashes[at] == hashes, at


def _evidence(data: np.ndarray, offsets: np.ndarray, known: Lexicon, machine: Transducer,
              classes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The summed weights of each text's matched clauses."""
    w = _words(data, offsets)
    total = np.zeros(len(offsets) - 1)
    if not len(w.starts):
        return total
    found, at = _find(classes[0], w.hashes)
    symbols = np.where(found, classes[1][at], OTHER)
    weights = np.where(symbols == THREAT, 1.0, 0.0)
    letters = byte_sequences(w.data)
    for n, (stems, weight) in known.stems.items():
        long = np.flatnonzero(w.ends - w.starts >= n)
        found, at = _find(stems, letters.hash(w.starts[long], w.starts[long] + n))
        symbols[long[found]] = INSULT
        weights[long[found]] = weight[at[found]]
    hot = np.flatnonzero(weights > 0)
    # A clause is known by its text and the number of clause ends before it.
    owner = np.searchsorted(w.offsets, np.arange(len(w.starts)), "right") - 1
    clause = np.cumsum(CLAUSE_END[data])[w.starts] + owner
    for c in np.unique(clause[hot]):
        first, last = np.searchsorted(clause, [c, c + 1])
        state, waiting = 0, 0.0
        for i in range(first, last):
            state, written, factor = machine.step(state, int(symbols[i]))
            # A threat counts when its target is named, so its weight waits until then.
            total[owner[first]] += factor * (weights[i] or (written == THREAT and waiting))
            waiting = max(waiting, weights[i] if symbols[i] == THREAT else 0.0)
    return total


def _score_rows(known: Lexicon):
    pairs = sorted((word_hash(word.encode()), kind) for kind, words in WORD_CLASSES.items()
                   for word in words.split())
    classes = np.array([h for h, _ in pairs], np.uint64), np.array([k for _, k in pairs])

    def rows(batches):
        machine = grammar()
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                score = 1 - 0.45 ** _evidence(data, offsets, known, machine, classes)
                rest = [c.slice(first, last - first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(score), *rest],
                                                 ["score", *batch.schema.names[1:]])
    return rows


def score_toxicity(docs: DataFrame, known: Lexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1) of every row."""
    return (docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
            .mapInArrow(_score_rows(known), "score double, id long")
            .select(F.col("id").alias(id_col), "score"))


def drop_toxic(docs: DataFrame, known: Lexicon, text_col: str = "text",
               threshold: float = 0.7) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    kinds = ", ".join(f"{n} {t}" for n, t in plain.dtypes)
    text = names[docs.columns.index(text_col)]
    return (plain.select(F.col(text).alias("text"), *names)
            .mapInArrow(_score_rows(known), f"score double, {kinds}")
            .filter(F.col("score") < threshold).select(*names).toDF(*docs.columns))
