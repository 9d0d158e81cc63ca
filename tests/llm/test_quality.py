"""Tests for passage encoding, the attention network and its held-out accuracy. The spam text is synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)
from wattledger.llm import queries
from wattledger.llm.attention import GatedAttention
from wattledger.llm.passages import PASSAGE_WORDS, encode_passages
from wattledger.llm.quality import drop_low_quality, train_quality
from wattledger.llm.tables import read_table

SPAM_PASSAGE = " ".join(["BUY!!! $$$"] * (PASSAGE_WORDS // 2))


def generate_eight_passages(rng: Random, spam_index: int | None) -> str:
    return "\n".join(
        SPAM_PASSAGE if i == spam_index else generate_text(rng, PASSAGE_WORDS)
        for i in range(8)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    rows = [
        (doc_id, generate_eight_passages(rng, None if doc_id % 2 else rng.randrange(8)))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in rows),
        (None, 1),
        (0, None),
        (1, 0),
        (900, 1),
        (905, 1),
    ]
    documents_df = create_documents_df(
        spark, rows + make_edge_case_documents("a short note")
    )
    return train_quality(
        documents_df, table(spark, labels, "doc_id bigint, label int"), steps=300
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [
        weights.shape
        for weights in GatedAttention.initial(4, rng, hidden=3, attended=2)
    ]
    network = GatedAttention(*(rng.normal(size=shape) for shape in shapes))
    features = rng.normal(size=(7, 4))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probability = network.forward(features, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for weights, gradients in zip(network, network.gradient(features, offsets, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_batch_encoding_matches_individual_encoding():
    texts = ["a b a b a b", None, generate_text(Random(1), 129), "", "a b a"]
    batch_features, offsets = encode_passages(pa.array(texts))
    assert np.diff(offsets).tolist() == [1, 1, 3, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [encode_passages(pa.array([text], pa.string()))[0] for text in texts]
        ),
    )


def test_scores_match_per_passage_reference(spark, model):
    net, rng = model.network, Random(11)

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    def reference_score(text: str) -> float:
        features, _ = encode_passages(pa.array([text]))
        hidden_states = [
            np.tanh((passage - model.centre) @ net.encoder + net.encoder_bias)
            for passage in features
        ]
        weights = [
            np.exp(
                (np.tanh(state @ net.content) * sigmoid(state @ net.gate)) @ net.readout
            )
            for state in hidden_states
        ]
        return sigmoid(
            np.average(hidden_states, axis=0, weights=weights) @ net.classifier
            + net.classifier_bias[0]
        )

    texts = [
        "",
        SPAM_PASSAGE,
        *(
            generate_eight_passages(rng, spam_index)[: rng.randint(9, 4_000)]
            for spam_index in range(12)
        ),
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    actual = dict(
        documents_df.select("text", model.score(documents_df["text"])).collect()
    )
    assert actual == pytest.approx(
        {text: reference_score(text) for text in texts}, abs=1e-8
    )


def test_spam_passage_gets_highest_attention_weight(spark, model):
    rng = Random(10)
    documents_df = create_documents_df(
        spark,
        [
            (spam_index, generate_eight_passages(rng, spam_index))
            for spam_index in range(10)
        ],
    )
    text_col = documents_df["text"]
    for spam_index, score, weights in documents_df.select(
        "doc_id", model.score(text_col), model.passage_weights(text_col)
    ).collect():
        assert sum(weights) == pytest.approx(1, abs=1e-5)
        assert (
            (score < 0.1 and np.argmax(weights) == spam_index)
            if spam_index < 8
            else score > 0.9
        )


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    rows = make_edge_case_documents(SPAM_PASSAGE)
    documents_df = create_documents_df(spark, rows)
    scores = dict(
        documents_df.select("text", model.score(documents_df["text"])).collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert (
        0
        < filtered_df.count()
        == sum(scores[text] >= 0.3 for _, text in rows)
        <= len(rows) - 4
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    documents_df = create_documents_df(spark, [(1, SPAM_PASSAGE)])
    untrained_model = train_quality(
        empty_df, table(spark, [], "doc_id bigint, label int")
    )
    assert documents_df.select(
        untrained_model.score(documents_df["text"])
    ).collect() == [(0.5,)]
    assert drop_low_quality(empty_df, untrained_model).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.1
