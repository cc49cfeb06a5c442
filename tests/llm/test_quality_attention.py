"""The passage classifier on documents made up for the test, of which only a part may be bad."""

import random

import numpy as np

from haulage.llm import quality_attention


def test_one_bad_passage_is_found_in_held_out_documents(spark):
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choice("river stone lamp green paper seven cloud bridge".split()) + draw.choice(["", "", ","]) for _ in range(n)) + "."
    junk = lambda n: " ".join(f"{draw.choice(['buy', 'win', 'now'])}{draw.choice(['###', '$$$', '%%%'])}" for _ in range(n))
    texts = [prose(300) + (" " + junk(150) if k % 3 == 0 else "") + " " + prose(300) for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (401, ""), (None, prose(9)), (402, prose(40_000))], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(1, None), (None, 0), (2, 7)], "doc_id long, quality int")
    model = quality_attention.train(docs, labels)
    scored = docs.select("doc_id", quality_attention.held_out(docs.doc_id).alias("held_out"), quality_attention.score(docs.text, model).alias("score")).collect()
    assert len(scored) == 404 and all(0 <= r.score <= 1 for r in scored)
    judged = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(judged) > 50 and sum(judged) >= 0.95 * len(judged)
    # The attention lies on the passage that decides.
    seen = model.forward(quality_attention.encode_passages(texts[0]), np.zeros(1, dtype=int))["share"]
    assert seen.argmax() in (1, 2, 3)
    assert quality_attention.train(docs, labels.limit(0)).score("any text") == 0.5


def test_slopes_are_those_of_the_loss():
    draw = np.random.default_rng(8)
    model = quality_attention.fit([np.zeros((1, quality_attention.WIDTH), dtype=np.float32)], [1], passes=1)
    model = quality_attention.AttentionModel({k: draw.normal(size=v.shape) / 4 for k, v in model.weights.items()})
    x, starts, y = draw.random((9, quality_attention.WIDTH)), np.array([0, 1, 5]), np.array([1, 0, 1])

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in model.slopes(x, starts, y).items():
        weight, at = model.weights[name], tuple(draw.integers(0, n) for n in model.weights[name].shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert np.isclose((above - loss()) / 2e-5, slope[at], atol=1e-6)
        weight[at] += 1e-5
