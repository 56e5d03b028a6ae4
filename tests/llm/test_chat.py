"""Formatted conversations: nothing is lost, nothing in a text can pass for a marker, and the mask covers the assistant."""

import random

import pyarrow as pa

from kairos.llm import chat
from kairos.llm.chat import CONTROLS, escape, format_chats, read_chats, unescape

SCHEMA = "conv_id long, turn long, role string, text string, loss string, n_turns int"


def _said(rng):
    """Made-up text out of pieces that could be mistaken for markers."""
    pieces = [*CONTROLS, "<", "[", "\\", "/s>", "<\\/s>", "[\\\\INST]", "assistant\n", "\n", "日本", "🙂", "plain words", ""]
    return "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))


def test_escaping_is_reversible():
    rng = random.Random(5)
    texts = [_said(rng) for _ in range(3000)]
    escaped = escape(pa.array(texts)).to_pylist()
    assert [unescape(t) for t in escaped] == texts and len(set(escaped)) == len(set(texts))
    assert not any(control in t for t in escaped for control in CONTROLS)


def _check(spark, rows):
    """Formatted and read back, the conversations are those of a plain grouping."""
    expected = {}
    known = [r for r in rows if r[0] is not None]
    for conv, _, role, text, *_ in sorted(known, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    chats = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(7))
    written = {r.conv_id: r for r in chats.where("conv_id is not null").collect()}
    found = {r.conv_id: r for r in read_chats(chats).where("conv_id is not null").collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == expected
    for conv, turns in expected.items():
        assert found[conv].learned == "".join(text for role, text in turns if role == "assistant")
        assert found[conv].n_chars == len(written[conv].text) and written[conv].n_turns == len(turns) == written[conv].text.count("<s>")
        assert len(written[conv].loss) == sum(role == "assistant" for role, _ in turns)
    assert chats.where("conv_id is null").count() == len(rows) - len(known)


def test_conversations_come_back_whole(spark):
    rng = random.Random(6)
    roles = ["user", "assistant", "assistant", "system", None, "a\nb%0A</s>"]
    rows = [(rng.choice([*range(60), None]), rng.choice([*range(9), None]), rng.choice(roles), rng.choice([None, *[_said(rng)] * 9]), "mine", 1)
            for _ in range(700)]
    rows += rows[:20] + [(1000, k, "user", "x" * 3000, "mine", 1) for k in range(300)]  # repeated rows, and a long conversation
    _check(spark, rows)


def test_blocks_end_between_conversations():
    """Whatever the size of the pieces that arrive, each conversation is formatted once and whole."""
    ids = [1, 1, 1, 2, None, None, 3, 3, 4, 4, 4, 4]
    rows = pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "role": ["user"] * 12, "text": [str(i) for i in range(12)]})
    whole = [r for b in chat._conversations(iter([rows])) for r in b.to_pylist()]
    assert [(r["conv_id"], r["n_turns"]) for r in whole] == [(1, 3), (2, 1), (None, 1), (None, 1), (3, 2), (4, 4)]
    for size in range(1, 12):
        pieces = [rows.slice(a, size) for a in range(0, 12, size)]
        assert [r for b in chat._conversations(iter(pieces)) for r in b.to_pylist()] == whole


def test_no_rows(spark):
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA))).collect() == []
