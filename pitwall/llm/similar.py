"""Links documents whose sets of word n-grams are similar, exactly, without comparing all pairs.

A document is the set of its distinct word n-grams.  The n-grams are hashed into groups, and
the counts per group are the document's point.  Two sets overlap by no more than the summed
minima of their coordinates, and a set overlaps every set inside a box of an R-tree by no more
than the summed minima with the box's upper corner, so most pairs fall without being looked at;
surviving pairs are verified on the n-grams themselves.

What brings documents to the same tree: similar sets differ in few n-grams.  Hashed into more
groups than can differ, they agree on the whole content of at least one, so no link depends on
chance.  Documents that agree on a group's content form a family around the smallest of them.

Most families share a common phrase and nothing else, so their members are compared by sketches
first: one bit per hash value, telling whether an odd number of the set's n-grams has it.  Every
bit in which two sketches differ stands for an n-gram that only one of the sets holds, so sets
whose sketches differ in too many bits cannot link.  The others, joined across all families, form
clusters; each text belongs to one cluster at most and is sent there once, to a tree of its own.
A family or cluster too large for one task is cut into blocks, and every two blocks are searched
together.  Only links that join what was still apart leave a task, so a cluster of thousands of
near copies yields one link each.

Sets are compared by 64-bit hashes.  Documents with equal sets are one set from the start.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.tables import stored
from pitwall.llm.words import Sequences, Words, mix, signed, within, word_chunks

#: Sizes of one class differ by this factor at most; sets of a class share their groups.
CLASS_RATIO = 1.5
#: n-grams in a block of a family or cluster; one task searches two blocks at most.
BLOCK_GRAMS = 2_000_000
#: Coordinates of a point, and points in a leaf of the tree.
COORDINATES = 64
LEAF = 32


class Rule(NamedTuple):
    """Sets of word n-grams (``words`` each) link at ``percent`` Jaccard similarity or more."""

    words: int = 3
    percent: int = 90

    def links(self, overlap, size_a, size_b):
        """Whether sets of these sizes and overlap link, in whole numbers."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def differing(self, size: int) -> int:
        """n-grams that two linked sets of at most this size can have apart."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


def gram_sets(w: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all documents in order, and each one's document.

    A document of fewer words has its whole sequence as its only n-gram.
    """
    sequences = Sequences(w.hashes)
    starts, owner = within(w.offsets, words)
    counts = np.diff(w.offsets)
    short = np.flatnonzero((counts > 0) & (counts < words))
    grams = np.concatenate([sequences.hash(starts, starts + words),
                            sequences.hash(w.offsets[short], w.offsets[short + 1])])
    owner = np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], owner[new]


def _set_ids(grams: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's number of n-grams, and a hash of its set."""
    sizes = np.bincount(owner, minlength=n)
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, owner, mix(grams))
    return sizes, signed(mix(sums + sizes.astype(np.uint64)))


def sketches(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Per set one bit for each hash value: whether an odd number of its n-grams has that value.

    There are as many values as n-grams, rounded up to a power of two, and 64 at least.
    """
    bits = np.where(sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64), 0)
    ends = np.append(0, np.cumsum(bits))
    value = mix(grams ^ np.uint64(0x2545F4914F6CDD1D)) & (bits[owner] - 1).astype(np.uint64)
    odd = np.bincount(ends[owner] + value.astype(np.int64), minlength=int(ends[-1])) & 1
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(ends // 8), pa.py_buffer(np.packbits(odd.astype(np.uint8), bitorder="little"))])


def _class_bounds(largest: int) -> np.ndarray:
    """Where the classes of set sizes begin."""
    bounds = [1]
    while bounds[-1] <= 2 * largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    return np.array(bounds)


def family_keys(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
                rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that every two linked sets have one in common, and each key's document."""
    keys, owners = [], []
    bounds = _class_bounds(int(sizes.max(initial=1)))
    own = np.searchsorted(bounds, sizes, "right") - 1
    # A set also joins the class above if a linked, larger set may be there.
    above = (sizes > 0) & (100 * sizes // rule.percent >= bounds[own + 1])
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    for kind, members in ((own, sizes > 0), (own + 1, above)):
        apart = np.array([rule.differing(int(b) - 1) for b in bounds[1:]] + [0])[kind]
        # Groups that are empty in both sets show nothing, so there are some to spare.
        spare = np.where(apart > 0, 3 + apart // 16, 0)
        groups = np.where(members, apart + 1 + spare, 0)
        base = np.cumsum(groups) - groups
        group = (spread % np.maximum(groups[owner], 1).astype(np.uint64)).astype(np.int64)
        inside = members[owner]
        slot = base[owner[inside]] + group[inside]
        content = np.zeros(int(groups.sum()), np.uint64)
        np.add.at(content, slot, mix(grams[inside]))
        filled = np.bincount(slot, minlength=len(content)) > 0
        whose = np.repeat(np.arange(len(sizes)), groups)
        group = np.arange(len(content)) - base[whose]
        salt = mix((kind[whose] * 1_000_003 + group + 1).astype(np.uint64))
        keys.append(mix(content ^ salt)[filled])
        owners.append(whose[filled])
        # Sets with more empty groups than spare ones also go by their smallest n-grams, of
        # which linked sets always share one.
        empty = np.bincount(whose[~filled], minlength=len(sizes))
        thin = np.flatnonzero((empty > spare) & members)
        first = np.searchsorted(owner, thin)
        for doc, a in zip(thin, first):
            n = int(sizes[doc])
            few = n - -(-rule.percent * n // 100) + 1
            keys.append(mix(grams[a:a + few] + np.uint64(1)))
            owners.append(np.full(few, doc))
    return np.concatenate(keys), np.concatenate(owners)


def _set_rows(rule: Rule):
    def rows(batches):
        for batch in batches:
            for first, last, w in word_chunks(batch.column(1), lower=True):
                grams, owner = gram_sets(w, rule.words)
                sizes, ids = _set_ids(grams, owner, last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(sizes),
                     pa.array(ids, mask=sizes == 0),
                     sketches(grams, owner, sizes).cast(pa.binary())], ["id", "n", "set", "sketch"])
    return rows


def _key_rows(rule: Rule):
    def rows(batches):
        seen = set()
        for batch in batches:
            for _, _, w in word_chunks(batch.column(0), lower=True):
                grams, owner = gram_sets(w, rule.words)
                sizes, ids = _set_ids(grams, owner, len(w.offsets) - 1)
                # One of several equal sets brings all that their keys can tell.
                for doc, name in enumerate(ids.tolist()):
                    if name in seen:
                        sizes[doc] = 0
                    seen.add(name)
                keys, whose = family_keys(grams, owner, sizes, rule)
                yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(ids[whose])],
                                                 ["key", "set"])
    return rows


def close_sketches(bits: list[np.ndarray], sizes: np.ndarray, side: np.ndarray,
                   rule: Rule) -> list[tuple[int, int]]:
    """Pairs that connect the given sets as all pairs that may link by their sketches would.

    ``side`` is as in :func:`join_points`.
    """
    n, found = len(sizes), []
    order = np.argsort(sizes, kind="stable")
    sizes, side, group = sizes[order], side[order], np.arange(n)
    words = np.array([len(bits[i]) for i in order])
    for width in np.unique(words):
        # Longer sketches fold to this width: a value's bit is the parity of all that end like it.
        begin = np.searchsorted(words, width)
        level = np.stack([np.bitwise_xor.reduce(bits[i].reshape(-1, width), axis=0)
                          for i in order[begin:]])
        for i in range(begin, np.searchsorted(words, width, "right")):
            last = np.searchsorted(sizes, 100 * sizes[i] // rule.percent, "right")
            others = np.arange(i + 1, last)
            others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 2))]
            apart = np.bitwise_count(level[others - begin] ^ level[i - begin]).sum(axis=1, dtype=np.int64)
            for j in others[(100 + rule.percent) * apart <= (100 - rule.percent) * (sizes[others] + sizes[i])]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    found.append((int(order[i]), int(order[j])))
    return found


def _compare_sketches(rule: Rule):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set").to_numpy()
        bits = [np.frombuffer(b, np.uint64) for b in table.column("sketch").to_pylist()]
        pairs = close_sketches(bits, table.column("n").to_numpy(), table.column("side").to_numpy(), rule)
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
                         "b": pa.array([ids[j] for _, j in pairs], pa.int64())})
    return compare


def join_points(grams: np.ndarray, owner: np.ndarray, sizes: np.ndarray, side: np.ndarray,
                rule: Rule) -> list[tuple[int, int]]:
    """Links that connect the given sets as all their links would; only sides that differ link.

    ``side`` is 0 or 1 per set, or 2 throughout for a search within one block.
    """
    n = len(sizes)
    order = np.argsort(sizes, kind="stable")
    rank = np.empty(n, np.int32)
    rank[order] = np.arange(n)
    names, token = np.unique(grams, return_inverse=True)
    place = rank[owner]
    by_set = np.argsort(place, kind="stable")
    token, place, sizes, side = token.astype(np.int32)[by_set], place[by_set], sizes[order], side[order]
    del by_set
    begin = np.append(0, np.cumsum(sizes))
    points = np.zeros((n, COORDINATES), np.int32)
    np.add.at(points, (place, (mix(names) % np.uint64(COORDINATES)).astype(np.int64)[token]), 1)
    leaves = np.arange(0, n, LEAF)
    corners = np.maximum.reduceat(points, leaves, axis=0)
    group, found = np.arange(n), []
    marked = np.zeros(len(names), bool)
    share = rule.percent / (100 + rule.percent)
    for i in range(n - 1):
        last = np.searchsorted(sizes, 100 * sizes[i] // rule.percent, "right")
        need = share * 2 * sizes[i] - 1e-6
        near = np.arange((i + 1) // LEAF, -(-last // LEAF))
        near = near[np.minimum(corners[near], points[i]).sum(axis=1) >= need]
        others = (near[:, None] * LEAF + np.arange(LEAF)).ravel()
        others = others[(others > i) & (others < last)]
        others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 2))]
        bound = np.minimum(points[others], points[i]).sum(axis=1)
        others = others[bound >= share * (sizes[others] + sizes[i]) - 1e-6]
        if not len(others):
            continue
        marked[token[begin[i]:begin[i + 1]]] = True
        lengths = sizes[others]
        ahead = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) + np.repeat(begin[others] - ahead, lengths)
        overlap = np.add.reduceat(marked[token[at]].astype(np.int64), ahead)
        marked[token[begin[i]:begin[i + 1]]] = False
        for j in others[rule.links(overlap, sizes[i], lengths)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def _search_block(rule: Rule):
    def search(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        ids, side = table.column("set").to_numpy(), table.column("side").to_numpy()
        parts = [(first, *gram_sets(w, rule.words)) for first, _, w in word_chunks(texts, lower=True)]
        grams = np.concatenate([g for _, g, _ in parts])
        owner = np.concatenate([first + o for first, _, o in parts]).astype(np.int32)
        del parts
        # Another row with the same id may have brought a text of another set.
        right = np.flatnonzero(_set_ids(grams, owner, len(ids))[1] == ids)
        if len(right) < len(ids):
            inside = np.isin(owner, right)
            grams, owner = grams[inside], np.searchsorted(right, owner[inside])
            ids, side = ids[right], side[right]
        links = join_points(grams, owner, np.bincount(owner, minlength=len(ids)), side, rule)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})
    return search


def _covered(members: DataFrame) -> DataFrame:
    """Centres of families that need no search.

    Some have one member, whose text occurs repeatedly.  Others lie whole inside the family of a
    smaller centre, which is so if the smallest centre of every member is the same one.
    """
    first = members.groupBy("set").agg(F.min("centre").alias("top"))
    return (members.join(first, "set").groupBy("centre")
            .agg(F.min("top").alias("low"), F.max("top").alias("high"),
                 F.count("*").alias("n"))
            .filter("n = 1 or low = high and low < centre").select("centre"))


def _in_blocks(families: DataFrame, block_grams: int) -> DataFrame:
    """Members (``centre``, ``set``, ``n`` and more) once for every two blocks to search together.

    These are ``low`` and ``high``; ``side`` tells them apart, and is 2 where they are the same.
    """
    blocks = (families.groupBy("centre")
              .agg(F.ceil(F.sum("n") / block_grams).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    return (families.join(blocks, "centre").withColumn("block", block)
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with"),
                          "side": F.when(F.col("block") == F.col("with"), 2)
                          .otherwise((F.col("block") > F.col("with")).cast("int"))})
            .drop("blocks", "block", "with"))


def similar_documents(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id",
                      text_col: str = "text",
                      block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """Every row's id, ``n_shingles`` and ``component_id``: the smallest id linked to it.

    Links reach over other documents.  Letters A to Z count as a to z.  A text without words,
    empty or null, has no n-grams and links with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(_set_rows(rule), "id long, n long, set long, sketch binary"), "sets")
    kinds = (sets.filter("set is not null").groupBy("set")
             .agg(F.min("id").alias("first"), F.max("n").alias("n"), F.any_value("sketch").alias("sketch")))
    keys = texts.select("text").mapInArrow(_key_rows(rule), "key long, set long")
    # There are far more keys than anything else here, so they are shuffled only once.
    same_key = Window.partitionBy("key")
    members = stored(keys.withColumns({"centre": F.min("set").over(same_key), "top": F.max("set").over(same_key)})
                     .filter("centre < top").select("centre", "set").distinct(), "members")
    families = members.join(_covered(members), "centre", "left_anti").join(kinds.drop("first"), "set")
    close = components(_in_blocks(families, block_grams).groupBy("centre", "low", "high")
                       .applyInArrow(_compare_sketches(rule), "a long, b long"))
    clusters = stored(close.select("a", "b").unionAll(close.select("b", "b").distinct()).toDF("set", "centre")
                      .join(kinds.drop("sketch"), "set"), "clusters")
    placed = _in_blocks(clusters, block_grams)
    links = (placed.join(texts, placed["first"] == texts["id"])
             .select("centre", "low", "high", "set", "side", "text")
             .groupBy("centre", "low", "high").applyInArrow(_search_block(rule), "a long, b long"))
    linked = components(links)
    heads = kinds.join(linked, kinds["set"] == linked["a"], "left").select(
        "set", "first", F.coalesce("b", "set").alias("head"))
    smallest = heads.groupBy("head").agg(F.min("first").alias("component"))
    named = heads.join(smallest, "head").select("set", "component")
    return (sets.join(named, "set", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def drop_similar(docs: DataFrame, rule: Rule = Rule(5, 80), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns."""
    first = (similar_documents(docs.select(id_col, text_col), rule, id_col, text_col)
             .filter(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_later")))
    return docs.join(first, docs[id_col].cast("long") == first["_later"], "left_anti")
