"""Packed sequences against the tokenizer run on whole texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pitwall.llm.packing import BestFit, pack

SCHEMA = "doc_id long, text string, length string"


def made_up_rows():
    """Invented texts with odd white space, control strings, emptiness and great length."""
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "\n\n ", " ", "   \n", "　", "  ", "\u0085",
             " \n\n", "don't", "été", "12", "!?",
             "<|endoftext|>", "\t\t", "\x1c", "漢字", "é", " a", "Z's"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", " ", "word " * 5000, "a" * 3000, texts[0], "\n", "x   y", " lead", "trail  "]
    return [(i if i != 5 else 4, t, "clash") for i, t in enumerate(texts)]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    rows = made_up_rows()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = 64
    want = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        head = len(ids) % size or size
        cuts = [0, *range(min(head, len(ids)), len(ids) + 1, size)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                 for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = pack(spark.createDataFrame(rows, SCHEMA).repartition(3), size=size).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(places) <= 1.1 * sum(w[3] for w in want) / size + 1


def test_fullest_sequence_closes_first():
    packer = BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    # Sequence 1 had 3 free and was closed for sequence 2; 0 still has 4.
    assert packer.place(3) == (0, 6)
    assert packer.place(2) == (2, 8)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).collect() == []
