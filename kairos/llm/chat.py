"""Conversations as training text: marked turns, escaped control strings and a loss mask.

A turn is written as ``<s>role``, a line break, the text and ``</s>`` with a
line break.  Control strings inside roles and texts get a backslash behind their
first character, so ``</s>`` becomes ``<\\/s>`` and ``<\\/s>`` becomes
``<\\\\/s>``; line breaks and percent signs in roles become ``%0A`` and ``%25``.
Texts are assembled a block at a time, as columns of bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from kairos.llm.text import blocks, text_bytes

OPEN, BREAK, CLOSE = b"<s>", b"\n", b"</s>\n"
# Strings that tokenizers and common chat templates act on.  Only the first character is < or [, so none overlap.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
LEARNED = "assistant"
# Bytes of text assembled at once; one longer conversation makes a block of its own.
BLOCK_BYTES = 4 << 20

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = rf"([<\[])(\\*)({_REST})"
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)

CHAT_SCHEMA = "conv_id long, n_turns long, text string, loss array<struct<start:long,length:long>>"
TURNS_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, learned string, n_chars long"


def escape(texts: pa.Array) -> pa.Array:
    """The texts without control strings, and empty texts for nulls; ``unescape`` gives the originals back."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """A role must end at the line break, so its own are escaped too."""
    return pc.replace_substring(pc.replace_substring(escape(roles), "%", "%25"), "\n", "%0A")


def _role(text: str) -> str:
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


def _scatter(out: np.ndarray, at: np.ndarray, texts: pa.Array) -> None:
    """Copy each text to its place in ``out``."""
    data, first = text_bytes(texts)
    out[np.arange(len(data)) + np.repeat(at - first[:-1], np.diff(first))] = data


def assemble(turns: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
    """Format whole conversations; conversation c has the rows ``first[c]`` up to ``first[c + 1]`` of ``turns``."""
    parts = [OPEN, _escape_role(turns.column("role")), BREAK, escape(turns.column("text")), CLOSE]
    sizes = np.stack([np.full(turns.num_rows, len(p)) if isinstance(p, bytes) else pc.binary_length(p).to_numpy() for p in parts], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts = ends - sizes
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    for k, part in enumerate(parts):
        if isinstance(part, bytes):
            out[starts[:, k, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            _scatter(out, starts[:, k], part)
    offsets = np.append(starts[first[:-1], 0], len(out))
    texts = pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int32)), buffer)

    learned = np.flatnonzero(pc.equal(turns.column("role"), LEARNED).fill_null(False).to_numpy(zero_copy_only=False))
    chars = np.append(0, np.cumsum((out & 0xC0) != 0x80))  # characters before each byte
    owner = np.searchsorted(first, learned, "right") - 1
    begin, end = chars[starts[learned, 3]], chars[ends[learned, 3]]
    spans = pa.StructArray.from_arrays([pa.array(begin - chars[offsets[owner]]), pa.array(end - begin)], ["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, first), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([turns.column("conv_id").take(pa.array(first[:-1])), pa.array(np.diff(first)), texts, loss],
                                      ["conv_id", "n_turns", "text", "loss"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format rows that come ordered by conversation, some megabytes at a time; no conversation is cut."""
    waiting: list[pa.RecordBatch] = []
    starts: list[np.ndarray] = []
    rows, last = 0, None

    def ready() -> pa.RecordBatch:
        return assemble(pa.concat_batches(waiting), np.concatenate([*starts, [rows]]))

    for batch in blocks(batches, limit=BLOCK_BYTES):
        ids = batch.column("conv_id")
        number, known = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
        new = np.ones(len(ids), bool)
        new[1:] = (number[1:] != number[:-1]) | ~known[1:] | ~known[:-1]
        new[0] = not known[0] or last != number[0]
        last = number[-1] if known[-1] else None
        begins = np.flatnonzero(new)
        if len(begins) and rows + begins[-1]:
            waiting.append(batch.slice(0, begins[-1]))
            starts.append(rows + begins[:-1])
            rows += int(begins[-1])
            yield ready()
            batch, begins, waiting, starts, rows = batch.slice(begins[-1]), np.zeros(1, np.int64), [], [], 0
        waiting.append(batch)
        starts.append(rows + begins)
        rows += batch.num_rows
    if rows:
        yield ready()


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns``, the formatted ``text`` and ``loss``: where
    in it (in characters) the assistant's words stand, one span per turn, markers
    excluded.  Turns come in the order of ``turn``, those without a number last,
    equal numbers by role and text; repeated rows are repeated turns.  Null roles
    and texts are empty.  A row without ``conv_id`` is a conversation of its own.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    dealt = rows.repartition("conv_id", alone).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(_conversations, CHAT_SCHEMA)


def read_chats(chats: DataFrame) -> DataFrame:
    """What formatted conversations hold.

    Returns ``conv_id``, ``turns``, ``learned`` (all text under the loss mask, as
    it was before escaping) and ``n_chars``, the length of the formatted text.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=BLOCK_BYTES):
            texts = batch.column("text").to_pylist()
            turns = [[{"role": _role(role), "text": unescape(text)} for role, text in _TURN.findall(chat)] for chat in texts]
            learned = ["".join(unescape(chat[s["start"]:s["start"] + s["length"]]) for s in spans)
                       for chat, spans in zip(texts, batch.column("loss").to_pylist())]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["conv_id", "turns", "learned", "n_chars"])

    return chats.mapInArrow(parse, TURNS_SCHEMA)
