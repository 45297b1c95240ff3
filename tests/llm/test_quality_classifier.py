"""The quality model on held-out texts, and texts without anything to measure."""

import random

import numpy as np

from spillway.llm import gam
from spillway.llm.quality_classifier import FIGURES, figures, learn_quality, measure_texts, score_quality


def test_interactions_are_learned():
    draw = np.random.default_rng(2)
    bins = draw.integers(0, gam.BINS, (6000, 3))
    truth = ((bins[:, 0] < 16) ^ (bins[:, 2] < 16)).astype(float)
    vector = gam.learn(bins[:4000], truth[:4000])
    assert ((gam.score(vector, bins[4000:]) > 0.5) == truth[4000:]).mean() > 0.97


def test_figures_of_a_text_do_not_depend_on_its_neighbours(texts):
    import pyarrow as pa

    together = figures(pa.array(texts, pa.string()))
    assert together.shape == (len(texts), len(FIGURES)) and np.isfinite(together).all()
    for text, own in zip(texts, together):
        assert np.allclose(figures(pa.array([text], pa.string()))[0], own)


def test_held_out_texts(spark, docs, no_docs):
    # Made up for the test: plain sentences, and the same words shouted or cut up with symbols.
    draw = random.Random(4)
    say = lambda: " ".join(draw.choices(["the", "cat", "house", "river", "walked", "over"], k=draw.randint(20, 60)))
    spoil = [str.upper, lambda t: t.replace(" ", "$$$ "), lambda t: t.replace(" ", "!! ")]
    rated = [(i, draw.choice(spoil)(say()) if i % 3 == 0 else say() + ".", float(i % 3 > 0)) for i in range(900)]
    measured = measure_texts(spark.createDataFrame([(i, t, q, None) for i, t, q in rated], "doc_id long, text string, label double, score string"))
    labels = spark.createDataFrame([(i, q if i % 50 else None) for i, _, q in rated], "doc_id long, label double")
    model = learn_quality(measured.where("doc_id < 600").join(labels, "doc_id"))
    found = {r.doc_id: r.score for r in score_quality(measured, model).collect()}
    held_out = [(found[i] >= 0.5) == q for i, _, q in rated[600:]]
    assert len(found) == 900 and sum(held_out) / len(held_out) > 0.97

    scores = [r.score for r in score_quality(measure_texts(docs), model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(measure_texts(no_docs), model).count() == 0


def test_without_labels_every_text_has_even_chances(docs):
    measured = measure_texts(docs)
    nothing = measured.selectExpr("*", "CAST(NULL AS INT) label")
    assert {r.score for r in score_quality(measured, learn_quality(nothing)).collect()} == {0.5}
