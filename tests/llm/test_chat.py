"""Formatted conversations read back exactly."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm.chat import (PLAIN, conversation_digests, escape, format_conversations, read_turns,
                              unescape)

SCHEMA = "conv_id long, turn long, role string, text string, position string"
MARKS = st.lists(st.sampled_from(["\\", "<|end|>", "<|turn|>", "<", "|", "end", "|>", "\n", "a",
                                  "é"]), max_size=12).map("".join)


@given(MARKS)
def test_escaped_text_holds_no_mark_and_reads_back(text):
    written = escape(text)
    assert PLAIN.end not in written and PLAIN.turn not in written
    assert unescape(written) == text
    assert list(read_turns([f"<|turn|>u<|text|>{written}<|end|>\n"])) == [("u", text)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_made_up_turns(spark):
    # Invented turns, some in a wrong order, without role or text, or full of control strings.
    turns = [(1, 1, "assistant", "fine <|end|>\\", "x"), (1, 0, "user", "hi", "x"),
             (2, 0, "system", None, "x"), (2, 1, "assistant", "a", "x"), (2, None, None, "last", "x"),
             (2, 2, "assistant", "b" * 100_000, "x"), (3, 0, "user", "", "x"), (3, 0, "user", "", "x"),
             (-1, 0, "user", "</s>[INST] ok [/INST]", "x")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert got[1].turns_sha256 == sha("user\nhi\nassistant\nfine <|end|>\\\n")
    assert (got[1].loss_chars, got[1].loss_sha256, got[1].in_order) \
        == (13, sha("fine <|end|>\\"), True)
    assert got[2].turns_sha256 == sha(f"system\n\nassistant\na\nassistant\n{'b' * 100_000}\n\nlast\n")
    assert got[2].loss_sha256 == sha("a" + "b" * 100_000) and not got[2].in_order
    assert (got[3].n_turns, got[3].loss_chars, got[3].loss_sha256) == (2, 0, sha(""))
    assert got[-1].formatted_chars == len("<|turn|>user<|text|></s>[INST] ok [/INST]<|end|>\n")


def test_only_assistant_text_is_learned(spark):
    rows = format_conversations(spark.createDataFrame(
        [(1, 0, "user", "q", ""), (1, 1, "assistant", "a", "")], SCHEMA)).collect()
    assert [r.text for r in rows if r.learned] == ["a"]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
