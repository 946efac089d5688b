"""Tests for the toxicity model's gradients, held-out accuracy and coverage of long texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spikewatch.llm import queries
from spikewatch.llm.memory import CHUNK_BYTES
from spikewatch.llm.recurrent import Network
from spikewatch.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity,
    training_sample,
)
from spikewatch.llm.toxicity_model import WINDOW_STRIDE, WINDOW_WORDS, _Windows
from spikewatch.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    sort_null_safe,
    assign_doc_ids,
    generate_words,
    results,
)
from tests.support import index_by_key, read_table_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def _text(seed: int, is_toxic: bool) -> str:
    """Generate a synthetic text, using made-up words that start with "grumbl" as insults."""
    words = generate_words(seed, 20 + seed % 150, vocabulary=400)
    if is_toxic:
        words.insert(seed % len(words), f"Grumbl{'aeiou'[seed % 5]}!")
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = frame(
        spark, [(doc_id, _text(doc_id, doc_id % 8 == 0)) for doc_id in range(400)]
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    return docs_df, create_literal_df(
        spark, [*labels, (8, 0), (9, None), (None, 1), (999, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 2, rng)))
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.arange(4) % 2
    sample_weights = np.arange(1, 5)
    gradients, d_inputs = network.gradients(inputs, labels, sample_weights)

    def compute_perturbed_loss(values: np.ndarray, index: tuple, delta: float) -> float:
        values[index] += delta
        logits = network.logits(inputs)
        values[index] -= delta
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits)

    for values, gradient in zip([*network, inputs], [*gradients, d_inputs]):
        for index in np.ndindex(values.shape):
            slope = (
                compute_perturbed_loss(values, index, 1e-6)
                - compute_perturbed_loss(values, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(slope, abs=1e-6)


def _reference_logit(network: Network, window: np.ndarray) -> float:
    states_by_direction = []
    for direction, step in enumerate((1, -1)):
        state = np.zeros(network.from_state.shape[2])
        states = []
        for embedding in window[::step]:
            input_proj = np.split(
                network.from_input[direction] @ embedding
                + network.gate_bias[direction, :, 0],
                3,
            )
            hidden_proj = np.split(network.from_state[direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            states.append(state)
        states_by_direction.append(states[::step])
    states = np.hstack(states_by_direction)
    attention_weights = np.exp(states @ network.attention)
    return (
        network.output @ (attention_weights @ states) / attention_weights.sum()
        + network.output_bias[0]
    )


def test_score_matches_max_reference_logit_over_windows(model):
    def embed_word(word: str) -> np.ndarray:
        word_windows = _Windows.of(pa.array([word]))
        return model.word_vectors(
            model.rows_of(word_windows), word_windows.feature_counts
        )[word_windows.words[0, 0]]

    for n_windows, last_word in [
        (1, "plain"),
        (1, "grumbla"),
        (4, "plain"),
        (4, "grumbla"),
    ]:
        words = [
            *generate_words(
                n_windows, WINDOW_WORDS + WINDOW_STRIDE * (n_windows - 1) - 1, 400
            ),
            last_word,
        ]
        embeddings = np.array(list(map(embed_word, words)), float)
        starts = range(0, n_windows * WINDOW_STRIDE, WINDOW_STRIDE)
        max_logit = max(
            _reference_logit(model.network, embeddings[start : start + WINDOW_WORDS])
            for start in starts
        )
        (score,) = model.scores(pa.array([" ".join(words)]))
        assert np.log(score / (1 - score)) == pytest.approx(max_logit, abs=1e-3)


def test_overwrites_score_column_and_scores_end_of_oversized_text(spark, model):
    text = " ".join(generate_words(1, 400, vocabulary=400) * 1100)
    docs_df = frame(spark, [(1, text), (2, f"{text} grumbla")]).withColumn(
        "score", F.lit("old")
    )
    assert len(text) > CHUNK_BYTES
    scores = dict(results(score_toxicity(docs_df, model), "doc_id", "score"))
    assert scores[1] < 0.5 <= scores[2]


def test_detects_unseen_word_form_anywhere_in_long_text(model):
    words = generate_words(1, 20_000, vocabulary=400)
    positions = [*range(0, 60, 7), 10_000, 20_000]
    texts = [
        " ".join([*words[:position], "grumblesome", *words[position:]])
        for position in positions
    ]
    scores = model.scores(pa.array([" ".join(words), *texts]))
    assert scores[0] < 0.5 <= scores[1:].min()


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_docs = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        *[(50, _text(501, False))] * 2,
        (None, _text(502, False)),
    ]
    docs_df = frame(
        spark, [*clean_docs, (60, _text(503, True)), (None, _text(504, True))]
    )
    scores = dict(results(score_toxicity(docs_df, model), "text", "score"))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert results(drop_toxic(docs_df, model), "doc_id", "text") == sort_null_safe(
        clean_docs
    )
    assert results(score_toxicity(frame(spark, []), model), "score") == []
    assert model.scores(pa.array([""])) < 0.5


def test_training_sample_respects_limits_with_duplicate_rows(examples):
    docs_df, labels_df = examples
    assert (
        18
        <= training_sample(docs_df.union(docs_df), labels_df, 20, 10**6).count()
        <= 20
    )
    texts = [
        row.text.encode()
        for row in training_sample(docs_df, labels_df, 400, 9000).collect()
    ]
    assert 0 < sum(map(len, texts)) <= 9000


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(8, 1)], 1)])
def test_scores_are_constant_when_a_class_is_missing(spark, examples, labels, score):
    model = train_toxicity(examples[0], create_literal_df(spark, labels, LABELS_SCHEMA))
    assert model.scores(pa.array(["", "grumbla"])).tolist() == [score, score]


def test_held_out_auc_and_accuracy_meet_thresholds(spark, medium_tables):
    scored = index_by_key(queries.toxicity_scores(spark, medium_tables), "doc_id")
    assert len(scored) == len(read_table_rows(medium_tables, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labelled = [
        row | scored[row["doc_id"]] for row in read_table_rows(medium_tables, "labels")
    ]
    held_out = [row for row in labelled if row["held_out"]]
    toxic_scores, clean_scores = (
        [row["score"] for row in held_out if row["toxic"] == label] for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() >= 0.9
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) >= 0.93
