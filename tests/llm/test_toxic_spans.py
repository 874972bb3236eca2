"""The random field against all tag sequences, and the scores on held-out made-up documents."""

import itertools
import random

import numpy as np
from samples import documents, odd_texts, words

from roamlens.llm import toxic_spans
from roamlens.llm.toxic_spans import Field, judge_toxicity, learn_toxicity, score_toxicity

# Made-up insults; the texts around them are made up too.
INSULTS = ["blorgface", "snivelpot", "Grumbletoad", "zwörgel"]


def test_marginals_match_all_tag_sequences():
    draw = np.random.default_rng(3)
    field = Field(draw.normal(size=toxic_spans.PLACES), -0.5, draw.normal(size=(2, 2)))
    places = draw.integers(0, toxic_spans.PLACES, (2, 11))
    first = np.isin(np.arange(11), [0, 4, 5])
    odds = field.odds(places)
    likely, pairs, total = np.zeros(11), np.zeros((2, 2)), 0
    for tags in itertools.product([0, 1], repeat=11):
        weight = np.prod([odds[t] for t in range(11) if tags[t]])
        inside = [(tags[t - 1], tags[t]) for t in range(11) if not first[t]]
        weight *= np.exp(sum(field.tags[x] for x in inside))
        total += weight
        likely += weight * np.array(tags)
        for x in inside:
            pairs[x] += weight
    found = field.marginals(places, first)
    np.testing.assert_allclose(found[0], likely / total)
    np.testing.assert_allclose(found[1], pairs / total)


def made_up_texts(count):
    draw = random.Random(5)
    texts, toxic = [], []
    for n in range(count):
        text = [draw.choice(COMMON) for _ in range(draw.randint(20, 80))]
        toxic.append(int(n % 4 == 0))
        for _ in range(3 * toxic[-1]):
            text.insert(draw.randint(0, len(text)), draw.choice(INSULTS))
        texts.append(" ".join(text))
    return texts, toxic


COMMON = words(11, 300)


def test_held_out_documents_and_spans(spark):
    texts, toxic = made_up_texts(600)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = judge_toxicity(documents(spark, texts), labels).collect()
    assert len(rows) == 600
    held = [r for r in rows if r.held_out]
    assert len(held) > 100
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.98 * len(held)
    for r in held:
        for span in r.spans:
            assert set(texts[r.doc_id][span.start : span.end].split()) <= set(INSULTS)


def test_odd_texts_and_labels(spark):
    texts, toxic = made_up_texts(200)
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None), (10**9, 1)], "doc_id long, toxic int")
    model = learn_toxicity(documents(spark, texts), labels)
    odd = [*odd_texts(), "A blorgface.", "x" * 100 + " " + " ".join(COMMON * 200) + " snivelpot!"]
    rows = {r.doc_id: r for r in score_toxicity(documents(spark, odd), model).collect()}
    assert len(rows) == len(odd)
    assert rows[0].score == rows[1].score == rows[2].score < 0.3
    assert all(odd[i][x.start : x.end] in INSULTS for i in (len(odd) - 2, len(odd) - 1) for x in rows[i].spans)
    assert min(rows[len(odd) - 1].score, rows[len(odd) - 2].score) > 0.3
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_without_labels_no_text_stands_out(spark):
    texts, _ = made_up_texts(10)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {round(r.score, 6) for r in judge_toxicity(documents(spark, texts), labels).collect()}
    assert len(scores) == 1
