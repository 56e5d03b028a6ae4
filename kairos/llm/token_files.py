"""Token ids of a corpus in compact binary blocks, and reading them back.

A block holds whole documents.  Its ids are replaced by their frequency rank in
the block, so common tokens take one byte, and written in a byte-aligned code
of variable length: one array of control bytes with the lengths of four numbers
each, and one array with the numbers' own bytes.  The list of ids by rank is
part of the block, so each block can be read alone.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from kairos.llm.text import blocks, text_bytes

END_ID = 0
# Tokens after which a block is closed; a longer document makes a block of its own.
BLOCK_TOKENS = 1 << 20
# Bytes of text whose distinct pieces are encoded together.
TEXT_BYTES = 12 << 20
# Strings given to the tokenizer at once, and pieces joined in each.
STRINGS, JOINED = 400, 50
_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_PUNCTUATION = np.isin(_BYTES, list(b",.;:!?"))
# Bytes that begin a character other than white space; of those beyond ASCII, some begin wide spaces.
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F) | (_BYTES > 0xC2) & (_BYTES < 0xE1) | (_BYTES > 0xE3)

BLOCK_SCHEMA = ("shard int, block int, n_tokens long, doc_ids array<long>, sizes array<long>, "
                "ids_by_rank binary, control binary, data binary")

# Byte lengths of the four numbers under each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Code numbers below 2**32 as control bytes and data bytes."""
    values = values.astype("<u4")
    length = np.uint8(1) + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = length - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack`` coded; a table gives the lengths for each control byte."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count].astype(np.int64)
    at = np.cumsum(length) - length
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    values = raw[at].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        more = length > k
        values[more] |= raw[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class Encoder:
    """A tokenizer that encodes each distinct piece of a block of texts once.

    Byte-level tokenizers with the usual split pattern begin a new token at
    every single space, line break or punctuation mark behind a word, so texts
    are cut there, and the pieces' ids joined are those of the whole text.  With
    any other kind of tokenizer the pieces are whole texts.  Nothing is kept from
    one block to the next.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split, special = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
        self.in_pieces = (
            parts.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \t\n\v\f\r,.;:!?") for t in special))
        # Byte-level tokens have a character for each byte; special tokens stand as they are.
        special_bytes = {t["content"]: len(t["content"].encode()) for t in special}
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(1 + max(vocabulary.values(), default=0), np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = special_bytes.get(token, len(token))

    def _cuts(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where pieces begin, and the end; every text begins a piece."""
        begins = np.zeros(len(data) + 1, bool)
        begins[rows] = True
        if self.in_pieces and len(data) > 2:
            before, here, after = data[:-2], data[1:-1], data[2:]
            space = _SPACE[here] & _VISIBLE[after] & ((here == 0x20) | ~_SPACE[before] & (before < 0x80))
            begins[1:-2] |= space | _PUNCTUATION[here] & _ALPHANUMERIC[before]
        return np.flatnonzero(begins)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for a in range(0, len(texts), STRINGS):
            for found in self.tokenizer.encode_batch_fast(texts[a:a + STRINGS], add_special_tokens=False):
                ids.append(np.array(found.ids, np.uint32))
                sizes.append(len(ids[-1]))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def _encoded(self, pieces: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """The ids of all pieces, in an order of their own, and the place of each piece in it."""
        data, begin = text_bytes(pieces)
        size = np.diff(begin)
        # A token begins at a space before a visible character whatever stands before it, so such pieces can be encoded joined.
        spaced = (size > 1) & (data[begin[:-1]] == 0x20) & _VISIBLE[data[np.minimum(begin[:-1] + 1, len(data) - 1)]] & self.in_pieces
        alone, joined = np.flatnonzero(~spaced), np.flatnonzero(spaced)
        ids, counts = self._ids(pieces.take(pa.array(alone)).to_pylist())
        data, begin = text_bytes(pieces.take(pa.array(joined)))
        groups = np.append(begin[:-1:JOINED], begin[-1])
        more, _ = self._ids(pa.LargeStringArray.from_buffers(len(groups) - 1, pa.py_buffer(groups), pa.py_buffer(data)).to_pylist())
        reached = np.cumsum(self.widths[more])
        ends = np.searchsorted(reached, begin[1:]) + 1
        if not np.array_equal(reached[ends - 1], begin[1:]):
            raise ValueError("the tokenizer joins words, so its texts can't be encoded in pieces")
        place = np.empty(len(size), np.int32)
        place[np.concatenate([alone, joined])] = np.arange(len(size))
        first = np.concatenate([[0], np.cumsum(counts), len(ids) + ends])
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.concatenate([ids, more]))), place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``END_ID``, and the number of ids of each text."""
        data, rows = text_bytes(texts)
        cuts = self._cuts(data, rows)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        ids, place = self._encoded(pieces.dictionary)
        found = ids.take(pa.array(place[pieces.indices.to_numpy()]))
        ends = found.offsets.to_numpy()[np.searchsorted(cuts, rows)].astype(np.int64)
        return np.insert(found.flatten().to_numpy(), ends[1:], END_ID), np.diff(ends) + 1


def _block(shard: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
    values = np.concatenate(ids)
    count = np.bincount(values)
    by_rank = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
    rank = np.zeros(len(count), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = pack(rank[values])
    row = {"shard": shard, "block": number, "n_tokens": len(values), "doc_ids": doc_ids, "sizes": np.concatenate(sizes).tolist(),
           "ids_by_rank": by_rank.astype("<u4").tobytes(), "control": control, "data": data}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenize ``text`` and write the ids to ``path`` in ascending ``doc_id`` order.

    The files are Parquet tables of binary blocks (``BLOCK_SCHEMA``), one shard
    per range of ids.  Each document is closed by id 0; a null or empty text is
    only that.  A special token's string in a text is that token, as the library
    has it by default.  Rows of equal ids stay next to each other, null ids come first.
    ``tokenizer`` is a tokenizer file, by default ``byte_bpe_50k.json`` in the
    folder named by TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        encoder, shard, number, size = Encoder(definition.value), TaskContext.get().partitionId(), 0, 0
        doc_ids, ids, sizes = [], [], []
        pool = pa.default_memory_pool()
        pool.release_unused()  # Python workers live on between jobs, with the memory that earlier ones took
        for batch in blocks(batches, limit=TEXT_BYTES):
            own, lengths = encoder.encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            ids.append(own)
            sizes.append(lengths)
            size += len(own)
            if size >= BLOCK_TOKENS:
                yield _block(shard, number, doc_ids, ids, sizes)
                number, size, doc_ids, ids, sizes = number + 1, 0, [], [], []
        if doc_ids:
            yield _block(shard, number, doc_ids, ids, sizes)
        pool.release_unused()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def decoded_documents(blocks_: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """For each block: its batch and row, the ids, and where each document begins among them."""
    for batch in blocks_:
        for i in range(batch.num_rows):
            ranks = unpack(batch.column("control")[i].as_py(), batch.column("data")[i].as_py(), batch.column("n_tokens")[i].as_py())
            ids = np.frombuffer(batch.column("ids_by_rank")[i].as_py(), "<u4")[ranks]
            yield batch, i, ids, np.cumsum([0, *batch.column("sizes")[i].as_py()])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files as ``doc_id`` and ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, ids, first in decoded_documents(batches):
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[i].values, lists], ["doc_id", "ids"])

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(decode, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in token files, from the files themselves.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the closing id) and ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers).  Only the counts of shards and blocks are summed across files.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    counts = files.select("shard", "block", "n_tokens")
    ahead = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = counts.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(shards, "shard")
              .select("shard", "block", (F.col("before") + F.col("within")).alias("block_start")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, ids, first in decoded_documents(batches):
            n, raw = len(first) - 1, memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(c)[i].as_py()] * n, pa.int32()) for c in ("shard", "block")]
                + [batch.column("doc_ids")[i].values, pa.array(first[:-1], pa.int64()), pa.array(np.diff(first), pa.int64()), pa.array(sums, pa.int64())],
                ["shard", "block", "doc_id", "place", "n_tokens", "ids_crc32"])

    found = files.mapInArrow(digest, "shard int, block int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["shard", "block"]).select("doc_id", (F.col("block_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
