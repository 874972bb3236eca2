"""Removal of repeated passages against a search through all earlier strings."""

import hashlib
import random

import pytest
from samples import documents, odd_texts, words

from conftest import data_dir
from roamlens.llm import repeats


def expected(texts: dict) -> dict:
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.LENGTH + 1):
            window = data[at : at + repeats.LENGTH]
            if window in seen:
                gone[at : at + repeats.LENGTH] = b"\x01" * repeats.LENGTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[key] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def passages() -> list[str]:
    """Texts that share passages of any length around the limit, inside other text and inside themselves."""
    draw, shared = random.Random(4), " ".join(words(21, 400))
    out = []
    for length in [90, 98, 99, 100, 101, 102, 130, 170, 300, 900]:
        for _ in range(4):
            at = draw.randrange(len(shared) - length)
            out.append(" ".join(words(draw.random(), 20)) + shared[at : at + length] + " ".join(words(draw.random(), 20)))
    out += ["ab" * 200, "a" * 99, "a" * 100, "a" * 101, "é" * 60, "xé" * 60, shared[:100], shared[1:150], shared]
    out += [f"{i} {shared[50:190]} {i}" for i in range(80)]
    return out


@pytest.mark.parametrize("given", ["made", "one partition", "stored"])
def test_removed_bytes_equal_a_plain_search(spark, given):
    if given == "stored":
        frame = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
        texts = {r["doc_id"]: r["text"] for r in frame.select("doc_id", "text").collect()}
    else:
        made = [*passages(), *[t and t[:3000] for t in odd_texts()], *passages()[:5]]
        texts = dict(enumerate(made))
        frame = documents(spark, made).repartition(1 if given == "one partition" else 7)
    rows = repeats.remove_repeats(frame, ["source"], with_text=True).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}
    want = expected(texts)
    assert len(rows) == len(texts)
    assert {k: (found[k], want[k]) for k in want if found[k] != want[k]} == {}


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(words(3, 80))
    frame = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id long, text string")
    assert {(r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(frame).collect()} == {(None, 0), (4, 0)}


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
