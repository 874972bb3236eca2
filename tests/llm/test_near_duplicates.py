"""Near-duplicate groups against all pairs compared in plain Python."""

import re

import pytest
from samples import documents, odd_texts, words

from conftest import data_dir
from roamlens.llm import near_duplicates
from roamlens.operators.components import components


def shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b])):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies() -> list[str]:
    """A chain of texts, each a little further from the first, a large group of copies, and texts around the threshold."""
    base, out = words(10, 120), []
    for step in range(12):
        base = base[:]
        base[step * 9] = f"changed{step}"
        out.append(" ".join(base))
    shared = words(11, 100)
    for copy in range(60):
        own = shared[:]
        own[copy] = f"own{copy}"
        out.append(" ".join(own))
    for extra in range(20, 45):
        out.append(" ".join(words(12, 104)[:104] + words(100 + extra, extra)))
    return out


@pytest.mark.parametrize("given", ["made", "small blocks", "stored"])
def test_groups_equal_all_pairs(spark, monkeypatch, given):
    if given == "small blocks":
        monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 500)
    if given == "stored":
        frame = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
        texts = {r["doc_id"]: r["text"] for r in frame.select("doc_id", "text").collect()}
    else:
        made = [*odd_texts(), *near_copies()]
        frame, texts = documents(spark, made), dict(enumerate(made))
    rows = near_duplicates.link_near_duplicates(frame).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)


def test_no_documents(spark):
    assert near_duplicates.link_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(40)]
    star = [(i, 100) for i in range(101, 140)]
    crossed = [(205, 203), (205, 201), (203, 202)]
    links = spark.createDataFrame(chain + star + crossed, "high long, low long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 201 for i in (201, 202, 203, 205)}
