"""Token ids of whole Arrow text columns, encoding each distinct word once.

Byte-level BPE splits a text before every run of white space that follows a word and never
merges across that place, so a text's ids are those of its words, each with the white space
before it.  A worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.words import byte_sequences, split_words, text_chunks

#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space that the tokenizer knows beyond ASCII; texts that hold it are encoded whole.
OTHER_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

#: Ids that a worker remembers at most before it starts anew.
REMEMBERED_IDS = 6_000_000
SLOTS = 1 << 21


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte: itself if printable."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranked(path: str):
    """The file's vocabulary for ``tiktoken``, which merges several times faster.

    It merges by rank, so this holds only where ids follow the order of the merges.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters, vocab = _byte_letters(), spec["model"]["vocab"]
    ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in special}
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")]
              for m in spec["model"]["merges"]]
    if merged != sorted(merged) or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


class Encoder:
    """Encodes texts as the ``tokenizers`` library does with the given file.

    The strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = _ranked(path)
        self.special = tuple(self.tokenizer.special_tokens_set)
        self._forget()

    def _forget(self) -> None:
        # Entry 0 stands for no word.  A hash's low bits name its slot; a later word may take it.
        self.slots = np.zeros(SLOTS, np.int32)
        self.known = np.zeros(1, np.uint64)
        self.where = np.zeros(1, np.int64)
        self.sizes = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        ordinary, full = self.tokenizer.encode_ordinary, self.tokenizer.encode
        return [full(t, allowed_special="all") if any(s in t for s in self.special)
                else ordinary(t) for t in texts]

    def _entries(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> np.ndarray:
        """Each word's entry; words without one are encoded, the same word once."""
        low = np.uint64(SLOTS - 1)
        entries = self.slots[hashes & low].astype(np.int64)
        missing = np.flatnonzero((self.known[entries] != hashes) | (entries == 0))
        if not len(missing):
            return entries
        fresh, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
        at = missing[at]
        blob = data.tobytes()
        coded = self._encode([blob[a:b].decode() for a, b in zip(starts[at].tolist(),
                                                                 ends[at].tolist())])
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        new = np.arange(len(fresh)) + len(self.known)
        self.known = np.append(self.known, fresh)
        self.where = np.append(self.where, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32,
                                                   int(sizes.sum())))
        self.slots[fresh & low] = new
        entries[missing] = new[back]
        return entries

    def chunks(self, texts: pa.Array):
        """Runs of whole rows: first row, last row + 1, ids, and where each row's ids start."""
        odd = np.asarray(pc.fill_null(pc.match_substring_regex(texts, OTHER_SPACE), False)
                         .to_numpy(zero_copy_only=False), bool)
        for first, last, data, offsets in text_chunks(texts):
            w = split_words(data, offsets)
            # A unit reaches from the end of the word before it, or the start of its text, to
            # the end of its own word; white space that ends a text is a unit of its own.
            cuts = np.sort(np.concatenate([w.ends, offsets]))
            cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
            starts, ends = cuts[:-1], cuts[1:]
            hashes = byte_sequences(data).hash(starts, ends)
            if len(self.ids) > REMEMBERED_IDS:
                self._forget()
            at = self._entries(hashes, data, starts, ends)
            sizes = self.sizes[at]
            total = np.append(0, np.cumsum(sizes))
            source = np.arange(total[-1]) + np.repeat(self.where[at] - total[:-1], sizes)
            ids = self.ids[source]
            bounds = total[np.searchsorted(cuts, offsets)]
            if odd[first:last].any():
                rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                for i in np.flatnonzero(odd[first:last]):
                    rows[i] = np.array(self._encode([texts[first + int(i)].as_py()])[0], np.uint32)
                bounds = np.append(0, np.cumsum([len(r) for r in rows]))
                ids = np.concatenate(rows)
            yield first, last, ids, bounds


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; a worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
