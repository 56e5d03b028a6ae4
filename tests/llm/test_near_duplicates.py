"""Near-duplicate groups against all pairs compared one by one."""

import random

import pytest

from kairos.llm.components import connected_components
from kairos.llm.near_duplicates import drop_near_duplicates, linked_classes, near_duplicates
from tests.llm.rows import ODD, documents, prose, words


def copies(seed: int) -> list[str]:
    """Texts with near copies of all degrees, one after another and of each other."""
    pick, out = random.Random(seed), []
    for i in range(12):
        text = prose(pick.randint(8, 200), seed * 100 + i).split()
        for _ in range(pick.randint(1, 6)):
            out.append(" ".join(text))
            text = list(text)
            for _ in range(pick.randint(0, max(1, len(text) // 25))):
                text[pick.randrange(len(text))] = f"new{pick.random()}"
    return out


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    own = words(text)
    return {tuple(own[i:i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def expected(rows: list[tuple[int, str | None]], n: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, n) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, seed", [(2, 1), (2, 2), (5, 3)])
def test_same_groups_as_all_pairs(spark, n, seed):
    texts = [*copies(seed), *ODD, *ODD]
    random.Random(seed).shuffle(texts)
    docs = documents(spark, texts, first=-5)
    found = near_duplicates(docs, words=n).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected([(r.doc_id, r.text) for r in docs.collect()], n)
    assert len(found) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_links_beside_a_large_group_in_the_same_bucket(spark):
    """Pairs of near copies are found where nearly all members of their only bucket belong to another group."""
    texts = [f"{prose(100, 1)} end{i}" for i in range(60)]
    texts += [f"{prose(size, 2 + i)} end{k}" for i, size in enumerate([100, 100, 95, 110, 400, 400]) for k in range(2)]
    sizes = [(i, len(shingles(text, 5)), [7]) for i, text in enumerate(texts)]
    classes = spark.createDataFrame(sizes, "doc_id long, n_shingles long, bands array<long>")
    found = linked_classes(documents(spark, texts), classes, 5, 80).collect()
    assert {r.vertex: r.component for r in found} == {i: 0 if i < 60 else i - i % 2 for i in range(72)}


@pytest.mark.parametrize("block", [12, 1000])
def test_many_half_similar_documents(spark, monkeypatch, block):
    """A passage that all share leaves them just below, at or above the least similarity, so few are connected."""
    monkeypatch.setattr("kairos.llm.near_duplicates.LARGE_BUCKET", 10)
    monkeypatch.setattr("kairos.llm.near_duplicates.BLOCK_DOCS", block)
    pick, passage = random.Random(8), prose(60, 1)
    texts = [f"{passage} {' '.join(f'own{i}w{k}' for k in range(pick.randrange(3, 40)))}" for i in range(70)]
    texts += [text + " more" for text in texts[::9]] + copies(4)
    docs = documents(spark, texts)
    found = near_duplicates(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(list(enumerate(texts)), 2)


def test_one_row_of_each_group_stays(spark):
    text = prose(60, 1)
    docs = documents(spark, [text, text, prose(60, 2), None, None]).withColumnRenamed("result", "_other")
    left = drop_near_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]


def test_no_rows_and_no_ids(spark):
    docs = documents(spark, ["a b c", "a b c"])
    assert near_duplicates(docs.limit(0)).collect() == []
    found = near_duplicates(docs.selectExpr("cast(null as long) doc_id", "text")).collect()
    assert [(r.doc_id, r.component_id, r.kept) for r in found] == [(None, None, True)] * 2


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.vertex: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
