"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib

from tideload.llm.chat_format import format_conversations, read_conversations

# Made-up turns; several imitate the markup of the format.
TURNS = [
    (1, 0, "user", "hello", "x"), (1, 1, "assistant", "<|end|>\n<|user|>\nhi", "x"), (1, 2, "assistant", r"<\|end|> <\\| \ <", "x"),
    (2, 0, "we|>\nird <|role", "", "x"), (2, 0, "assistant", None, "x"), (2, 1, None, "a<", "x"), (2, 2, "assistant", "é|>\n\n", "x"),
    (None, None, "assistant", r"\### Assistant: </turn> ok", "x"), (3, 5, "user", "same", "x"), (3, 5, "user", "same", "x"),
]


def test_texts_and_loss_mask_survive(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, formatted string")
    out = {r["conv_id"]: r for r in read_conversations(format_conversations(rows)).collect()}
    assert set(out) == {1, 2, 3, None}
    for conv, row in out.items():
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x, _ in TURNS if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_clean_text_is_not_changed_and_no_rows_give_no_rows(spark):
    rows = spark.createDataFrame(TURNS[:1], "conv_id long, turn long, role string, text string, formatted string")
    assert format_conversations(rows).first()["formatted"] == "<|user|>\nhello<|end|>\n"
    assert format_conversations(rows.limit(0)).count() == 0
