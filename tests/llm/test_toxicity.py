"""Test the toxicity classifier's gradients, held-out accuracy and training data sampling.

The toxic words in the synthetic texts are made up for these tests.
"""

import numpy as np
import pyarrow as pa
import pytest

from inkledger.llm.kernels import gru
from inkledger.llm.kernels.texts import Texts
from inkledger.llm.kernels.window_classifier import train
from inkledger.llm.queries import run_toxicity_scores
from inkledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    sample_training_data,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import make_df

TOXIC_WORDS = ("grobwazzle", "grobwizzer", "grobwhack", "yuckface")


@pytest.fixture(scope="module")
def model():
    texts = [
        f"{generate_text(n % 70, n)} {TOXIC_WORDS[n % 4] if n < 100 else ''} {generate_text(n % 50 + 1, -n)}"
        for n in range(300)
    ]
    return train(Texts.of(pa.array(texts)), np.arange(300) < 100, steps=60, seed=0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: 5 * weight.astype(float)
        for name, weight in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = gru.backward(
        weights, gru.forward(weights, inputs, keep_steps=True), grad_logits
    )
    for values, analytic_grad in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs).logits @ grad_logits
            values[index] += 1e-7
            numerical_grad = (
                gru.forward(weights, inputs).logits @ grad_logits - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(analytic_grad[index], abs=1e-4)


def test_detects_toxic_word_at_any_position_and_with_unseen_spelling(model):
    words = generate_text(150, seed=999).split(" ")
    toxic_texts = [
        " ".join([*words[:position], "YUCKFACE!", *words[position:]])
        for position in range(151)
    ]
    toxic_texts += [f"{generate_text(50_000, seed=1000)} yuckface", "you grobwazzlers"]
    scores = model.score(
        Texts.of(
            pa.array([*toxic_texts, " ".join(words), generate_text(50_000, seed=1000)])
        )
    )
    assert scores[:-2].min() > 0.5 > scores[-2:].max()


@pytest.mark.parametrize("texts", [["", "?!"], ["a", ""]])
def test_trains_on_nearly_empty_sample(texts):
    sample = Texts.of(pa.array(texts))
    scores = train(sample, np.array([1, 0]), steps=2, seed=0).score(sample)
    assert 0 <= scores[0] <= 1 and scores[1] == 0


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (9008, "yuckface"), (None, "grobwhack")]
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.score for row in scores if row.doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]
    assert_same_rows(
        drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS],
    )


def test_training_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        [
            *((n, generate_text(2 if n % 2 else 9, n)) for n in range(200)),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *((n, n % 2) for n in range(200)),
        (1, 0),
        (None, 1),
        (9004, None),
        (9005, 7),
        (9006, 1),
    ]
    config = TrainingConfig(rows_per_class=40, bytes_per_class=800)
    sample_df = sample_training_data(
        docs_df, make_df(spark, "doc_id long, toxic int", labels), config
    )
    sizes, classes = np.array(sample_df.selectExpr("length(text)", "toxic").collect()).T
    assert (
        35 <= (classes == 1).sum() <= 40
        and 750 < sizes[classes == 0].sum() <= 800
        and set(classes) == {0, 1}
    )


def test_predicts_held_out_labels(spark, sample_data):
    held_out_df = run_toxicity_scores(spark, str(sample_data / "sf0.1")).where(
        "held_out"
    )
    predictions = dict(held_out_df.select("doc_id", "predicted").collect())
    labels = sample_rows(sample_data, "sf0.1", "labels", "doc_id toxic")
    y_true, y_pred = np.array(
        [
            (toxic, predictions[doc_id])
            for doc_id, toxic in labels
            if doc_id in predictions
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02
