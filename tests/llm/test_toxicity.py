"""The toxicity classifier: held-out accuracy on invented texts, and its rule for weights against plain sums."""

import random

import numpy as np
import pytest

from jobforge.llm import toxicity


@pytest.fixture(scope="module")
def docs(spark):
    """Invented words; a fifth of the texts hold one of a few stand-ins for abuse, or two harmless words side by side."""
    rng = random.Random(1)
    usual = [f"w{i}" for i in range(500)]
    rows = []
    for n in range(1500):
        words, label = rng.choices(usual, k=rng.randint(5, 80)), int(n % 5 == 0)
        at = rng.randrange(len(words))
        if label:
            words[at:at] = rng.choice([["Bad1!"], ["bad2"], ["left", "right"], ["up", rng.choice(usual), "down"]])
        else:
            words[at:at] = rng.choice([["left"], ["right"], ["up"], ["down"], ["right", "left"]])
        rows.append((n, " ".join(words), label, "own"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string").repartition(3)


def test_held_out_texts(docs):
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    assert 0 < len(model.features) < 100  # of some ten thousand
    held_out = toxicity.score(docs, model).where("doc_id >= 1000").collect()
    right = [(r["score"] >= 0.3) == (r["toxic"] == 1) for r in held_out]
    assert len(held_out) == 500 and np.mean(right) > 0.97 and all(0 <= r["score"] <= 1 for r in held_out)


def test_odd_rows(spark, docs):
    labels = docs.select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.unionAll(spark.createDataFrame([(None, 1), (3, None), (9999, 1)], labels.schema)))
    rows = [(None, "BAD1", "x"), (1, None, "x"), (1, "", "x"), (1, "fine bad2", "x"), (1, "fine bad2", "x"), (2, "w1 " * 500_000 + "bad1", "x")]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1), model).collect()
    scores = [r["score"] for r in found]
    assert [(r["doc_id"], r["text"], r["row"]) for r in found] == rows
    assert scores[1] == scores[2] < 0.3 and scores[3] == scores[4] and min(scores[0], scores[3], scores[5]) > 0.3


def test_nothing_to_learn_from(spark, docs):
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_one_step_at_a_time():
    """Features seen too little keep weight 0; the others go against their gradients, each at its own rate."""
    rates = toxicity.Rates(alpha=1.0, beta=1.0, l1=0.8, l2=0.0)
    z, n = np.zeros((2, 3))
    toxicity.learn([(np.array([0, 1]), 1)], z, n, rates)
    assert z.tolist() == [-0.5, -0.5, 0] and n.tolist() == [0.25, 0.25, 0]
    weights = toxicity.weights_of(z, n, rates)
    assert np.allclose(weights, [0.5 / 1.5, 0, 0])
    toxicity.learn([(np.array([0, 1]), 1)], z, n, rates)
    slope = 1 / (1 + np.exp(-0.5 / 1.5)) - 1
    assert np.allclose(z[1:], [-0.5 + slope, 0]) and np.isclose(z[0], -0.5 + slope - (np.sqrt(0.25 + slope**2) - 0.5) * 0.5 / 1.5)
    assert toxicity.weights_of(z, n, rates)[1] > 0
