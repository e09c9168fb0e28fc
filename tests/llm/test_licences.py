"""Licence names and notices against plain searches of the words."""

import random
import re

from pitwall.llm.licence_texts import NAMES, NOTICES
from pitwall.llm.licences import find_licences, licence_labels

SCHEMA = "doc_id long, text string, label string"


def names(text):
    """Where each licence name stands, by a loop over all words."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), sorted((i, label) for name, label in NAMES.items() for i in range(len(words))
                              if words[i:i + len(name.split())] == name.split())


def made_up_rows():
    """Invented texts around licence words; many hold the German word "mit"."""
    rng = random.Random(8)
    parts = ["mit", "MIT", "License", "license,", "Apache", "general", "public", "GNU", "é", "x1", "Lizenz", "-",
             "mit Licénse", "MIT-License.", "Ämter", "don't", "\x7f", "\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", " \n", "mit license", "mit license mit license", "general public license",
              "mit " * 40_000 + "license", "the general public license\x00apache license"]
    return [(i, t, "clash") for i, t in enumerate(texts)]


def test_names_equal_a_loop_over_all_words(spark):
    rows = made_up_rows()
    got = licence_labels(spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        n, found = names(rows[r.doc_id][1])
        labels = ",".join(sorted({label for _, label in found}))
        starts = [i for i, _ in found] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) \
            == (n, len(found), starts[0], starts[-1], labels), r
        assert set(labels.split(",")) <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels)


def test_notices_are_found_reflowed_and_slightly_changed(spark):
    prose = "some words before it . "
    rows = []
    for i, (_, text, _) in enumerate(NOTICES):
        words = text.split()
        rows += [(3 * i, prose * 9 + text, ""), (3 * i + 1, prose + "\n * ".join(words).upper() + " and after", "")]
        # A long notice keeps its label when a word is missing and another is new.
        changed = words[:-2] + ["new", "words"] if len(words) > 30 else words
        rows.append((3 * i + 2, " ".join(changed), ""))
    for r in licence_labels(spark.createDataFrame(rows, SCHEMA)).collect():
        assert NOTICES[r.doc_id // 3][0] in r.labels.split(","), r


def test_half_a_notice_and_scattered_words_are_no_licence(spark):
    mit = next(text for label, text, _ in NOTICES if label == "mit").split()
    shuffled = random.Random(1).sample(mit, len(mit))
    rows = [(1, " ".join(mit[:9]), ""), (2, " ".join(shuffled), ""), (3, "SPDX-License-Identifier: BSD-3-Clause", "")]
    got = {r.doc_id: r.labels for r in licence_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "", 2: "", 3: "bsd"}


def test_places_and_empty_table(spark):
    df = spark.createDataFrame([(7, "Under the MIT License, or CC BY-NC 4.0", "")], SCHEMA)
    place = find_licences(df).collect()[0].places[0]
    assert (place.label, place.start, place.name) == ("mit", 2, True)
    assert licence_labels(df.limit(0)).collect() == []
