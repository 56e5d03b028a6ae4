"""Operators on whole tables: URL rules with aliases, the mix of sources, and token files."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kairos.llm.mixing import mix_sources, mixed_documents
from kairos.llm.token_files import Encoder, pack, read_token_ids, token_index, unpack, write_token_files
from kairos.llm.url_filter import filter_urls
from tests.llm.rows import ODD, documents, prose, words


def test_rules_and_aliases(spark):
    def refresh(url):
        return f'<meta http-equiv="refresh" content="0; url={url}">'

    pages = [(1, "https://A.Example.NET/en/x?q", "", "example.net/en/", "allow"), (2, "http://example.net/de/", "", "net/", "block"),
             (3, "http://example.com/de/1", "", "example.com/de/", "block"), (4, "http://notexample.com/de/1", "", None, "allow"),
             (5, "http://other.org/en/", '<link rel="canonical" href="http://example.com/de/1">', None, "block"),
             (6, "http://third.io/a", refresh("http://other.org/en/"), None, "block"),
             (7, "http://fourth.io/a", refresh("http://example.org/fr/"), None, "allow"),
             (8, "http://fifth.io/a", refresh("http://example.net/x") + '<link rel=canonical href="//fourth.io/a">', None, "allow"),
             (9, None, None, None, "allow"), (10, "no scheme", "", None, "allow"), (11, "http://net", "", None, "allow")]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in filter_urls(table).collect()}
    assert found == {p[0]: p[3:] for p in pages}
    assert filter_urls(table.limit(0)).collect() == []


def test_each_source_comes_near_its_target(spark):
    docs = documents(spark, [prose(20 + n % 50, n) for n in range(600)] + ODD)
    docs = docs.selectExpr("doc_id", "text", "case when doc_id % 20 = 3 then null when doc_id % 20 = 5 then 'tiny' else source end source", "size", "result")
    found = mix_sources(docs).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in found:
        assert r.size == len(words(text[r.doc_id])) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert len(found) == len(text) and sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).collect() == []


def test_numbers_survive_packing():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1] * 3, np.uint32)
    for n in range(len(values)):
        assert unpack(*pack(values[:n]), n).tolist() == values[:n].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_whole_texts(name):
    """Made-up texts with every mix of white space, punctuation and letters around the places where texts are cut."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    parts = [" ", " ", "  ", "\n", "\n\n", " \n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "word", "Über", "été", "слово", "日本", "🙂", ",", ".",
             "...", "?!", "'s", "'", "12", "3.5", "a-b", "<|endoftext|>", "_", "(x)", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000)]
    with open(path, encoding="utf-8") as f:
        ids, sizes = Encoder(f.read()).encode(pa.array([*texts, None]))
    plain = [[*e.ids, 0] for e in Tokenizer.from_file(path).encode_batch([*texts, ""], add_special_tokens=False)]
    ends = np.cumsum(sizes)
    assert [ids[a:b].tolist() for a, b in zip(ends - sizes, ends)] == plain


def test_memory_stays_level_over_many_blocks():
    """Of made-up words that never come again, some behind two spaces, none is kept."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read())

    def encode(turn):
        encoder.encode(pa.array([" ".join(f"w{turn}x{i}  y{i}" for i in range(4000))] * 3))

    encode(0)
    tracemalloc.start()
    encode(1)
    before = tracemalloc.get_traced_memory()[0]
    for turn in range(2, 12):
        encode(turn)
    after = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert after - before < 200_000


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, *(prose(n, n) for n in range(1, 200, 9)), "  two  spaces \n\n x", "nul\0byte and  <|endoftext|> it's 12345 "]
    write_token_files(documents(spark, texts).repartition(4), scratch + "/tokens", path)
    plain = Tokenizer.from_file(path)
    expected = [[*plain.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert {r.doc_id: r.ids for r in read_token_ids(spark, scratch + "/tokens").collect()} == dict(enumerate(expected))
    start = 0
    for r, ids in zip(token_index(spark, scratch + "/tokens").orderBy("doc_id").collect(), expected, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
