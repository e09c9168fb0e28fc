"""Token alignment against the tokenizers' own output and a count over all documents."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm import alignment
from pitwall.llm.encode import _byte_letters


def tokens(texts):
    """Each text's (id, bytes) lists of both tokenizers, or None where bytes are lost."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = _byte_letters()
    for text in texts:
        left = [(i, bytes(letters[c] for c in a.id_to_token(i)))
                for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else
                  b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        want = (" " + (text or "")).encode()
        right_way = text and all(b"".join(x for _, x in side) == want for side in (left, right))
        yield (left, right) if right_way else None


def brute(rows):
    spans = lambda side: [(i, sum(len(x) for _, x in side[:k]), sum(len(x) for _, x in side[:k + 1]))
                          for k, (i, _) in enumerate(side)]
    links, shown, sizes = {}, {}, {}
    for (doc, _, _), found in zip(rows, tokens([r[1] for r in rows])):
        left, right = map(spans, found or ((), ()))
        links[doc] = [(a, b) for a, a0, a1 in left for b, b0, b1 in right if a0 < b1 and b0 < a1]
        ends, last, groups = sorted({e for *_, e in left} & {e for *_, e in right}), 0, []
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if last <= s and e <= end)
                                   for side in (left, right)))
            last = end
        shown[doc] = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        sizes[doc] = (len(left), len(right), len(groups))
    count = Counter(p for held in links.values() for p in set(held))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return {d: (*sizes[d], len(held), sum(count[p] == best[p[0]] for p in held),
                sum(count[p] for p in held), shown[d]) for d, held in links.items()}


def made_up_rows():
    """Invented texts with rare white space, control strings, emoji and accents."""
    rng = random.Random(3)
    parts = ["the", "naïve", "Überraschung", "x\r", "\r\n", "\n\n", "\t", "  ", "   ", " ", "　",
             "</s>", "<|endoftext|>", "日本語", "🙂", "don't", "12345", "a_b", "{\r\n", "<0x0A>", "\v", "\f"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 30)))
             for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", "a ", " a", "a▁b", "▁", "the the the", "the the the",
              "nul \x00 byte", "z" * 300]
    return [(i, t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("per_part", [alignment.PAIRS_PER_PART, 150])
def test_equals_brute_force(spark, monkeypatch, per_part):
    monkeypatch.setattr(alignment, "PAIRS_PER_PART", per_part)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string").repartition(6)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
           for r in alignment.align_tokens(docs).collect()}
    assert got == brute(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same words"), (1, "same words")], "doc_id long, text string")
    got = alignment.align_tokens(docs).collect()
    assert len(got) == 2 and all(r.count_sum == 2 * r.n_links for r in got)
    assert alignment.align_tokens(docs.limit(0)).collect() == []
