"""Tests for the toxicity and quality classifiers. The texts and nonsense insults are synthetic."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from strandwise.llm import jobs, quality, recurrent, toxicity
from strandwise.llm.training import Sample, collect_labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows

INSULTS = ["zorbkin", "gwumph", "quaxbag"]
EMPTY_SAMPLE = Sample(pa.array([], pa.binary()), np.array([], bool))


def to_binary_array(texts):
    return pa.array([text or "" for text in texts], pa.binary())


def insulting(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{prose(seed + offset, rng.randint(5, 40))} {rng.choice(INSULTS)}"
        for offset in (0, 1000)
    )


def junk(seed):
    return prose(seed).replace(" ", " >>> ") if seed % 2 else f"{prose(seed, 1)} " * 50


def make_sample(make_positive, make_negative):
    return Sample(
        to_binary_array(
            [*map(make_positive, range(100)), *map(make_negative, range(100, 300))]
        ),
        np.arange(300) < 100,
    )


@pytest.fixture(scope="module")
def network():
    return toxicity.fit_toxicity_model(
        make_sample(insulting, lambda seed: prose(seed, seed - 99)), steps=150
    )


@pytest.fixture(scope="module")
def neighbours():
    return quality.fit_quality_model(make_sample(prose, junk))


@pytest.mark.parametrize(
    "job, label, threshold",
    [(jobs.toxicity_scores, "toxic", 0.5), (jobs.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy(spark, data_dir, job, label, threshold):
    sf_dir = data_dir.replace("sf0.01", "sf0.1")
    report_pdf = job(spark, sf_dir).toPandas()
    assert (
        len(report_pdf) == jobs.load(spark, sf_dir, "documents").count()
        and report_pdf["score"].between(0, 1).all()
    )
    assert report_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in report_pdf["doc_id"]
    ]
    assert (report_pdf["predicted"] == (report_pdf["score"] >= threshold)).all()
    held_out_pdf = report_pdf[report_pdf["held_out"]].merge(
        jobs.load(spark, sf_dir, "labels").toPandas(), on="doc_id"
    )
    assert (held_out_pdf["predicted"] == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() > 0.9


def test_training_sample_excludes_held_out_labels(spark, data_dir):
    labelled_df = jobs.load(spark, data_dir, "documents").join(
        jobs.load(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(labelled_df.select("doc_id", "text", "toxic"))
    expected = [
        (text.encode(), toxic == 1)
        for doc_id, text, toxic in rows
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    sample = jobs.training_sample(spark, data_dir, "toxic")
    assert_same_rows(zip(sample.texts.to_pylist(), sample.positive.tolist()), expected)


def test_sampling_respects_limits_and_handles_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(doc_id, "x" * 100) for doc_id in range(100, 200)]]
    )
    labels_df = spark.range(100, 200).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS label"
    )
    assert np.bincount(
        collect_labelled_sample(docs_df, labels_df, "label", rows_per_label=20).positive
    ).tolist() == [20, 10]
    assert (
        len(collect_labelled_sample(docs_df, labels_df, "label", max_bytes=1250).texts)
        == 12
    )
    dirty_labels_df = spark.sql(
        "VALUES (1, 0), (4, 0), (4, 1), (5, NULL), (7, 2), (NULL, 1), (999, 1) AS labels (doc_id, label)"
    )
    sample = collect_labelled_sample(docs_df, dirty_labels_df, "label")
    assert dict(zip(sample.texts.to_pylist(), sample.positive)) == {
        b"": False,
        b"one": True,
    }
    assert len(collect_labelled_sample(docs_df, labels_df.limit(0), "label").texts) == 0


def test_byte_limit_preserves_minority_class(spark):
    docs_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id AS doc_id", "repeat(string(id % 10), 12000) AS text"
    )
    sample = collect_labelled_sample(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 100 = 0) AS toxic"), "toxic"
    )
    assert np.bincount(sample.positive).tolist() == [(32 << 20) // 12_000 - 1000, 1000]


def reference_toxicity(text, model):
    """Compute the toxicity score without batching, looping over each word, window and direction."""
    word_ids = {
        word: word_id for word_id, word in enumerate(model.vocabulary.to_pylist(), 2)
    }
    weights = model.network

    def embed_word(word):
        padded = b" " + word + bytes(8)
        ngrams = [
            int.from_bytes(padded[offset : offset + size], "little")
            for offset in range(len(word) + 1)
            for size in (5, 7)
        ]
        subword_embedding = (
            sum(
                model.ngrams[ngram * 0x9E3779B97F4A7C15 % 2**64 >> 46]
                for ngram in ngrams
            )
            / (len(word) + 1) ** 0.5
        )
        return np.concatenate(
            [model.words[word_ids.get(word, 1) if word else 0], subword_embedding]
        )

    def iter_gru_outputs(embeddings, direction):
        state = np.zeros(toxicity.HIDDEN_DIM)
        for embedding in embeddings:
            gate_inputs = [
                embedding @ weights["input"][gate, direction]
                + weights["gate_bias"][gate, direction, 0]
                for gate in range(3)
            ]
            reset, update = (
                1
                / (
                    1
                    + np.exp(
                        -gate_inputs[gate] - state @ weights["state"][gate, direction]
                    )
                )
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                gate_inputs[2] + reset * (state @ weights["state"][2, direction])
            )
            yield state @ weights["heads"][direction]

    words, logits = text.lower().encode().split(), []
    for start in range(0, max(len(words) - 8, 1), 24):
        embeddings = [embed_word(word) for word in (words[start:] + [b""] * 32)[:32]]
        attention_scores, values = (
            np.array([*iter_gru_outputs(embeddings, 0)])
            + np.array([*iter_gru_outputs(embeddings[::-1], 1)])[::-1]
        ).T
        logits.append(
            np.average(values, weights=np.exp(attention_scores)) + weights["bias"][0]
        )
    return 1 / (1 + np.exp(-max(logits)))


def test_toxicity_scores_match_reference(network, monkeypatch):
    monkeypatch.setattr(toxicity, "BYTES_PER_BLOCK", 50)
    texts = [
        *map(insulting, range(700, 705)),
        *[prose(size, size) for size in (1, 32, 33, 56, 57)],
        "zorbkin" * 40,
    ]
    expected = [reference_toxicity(text, network) for text in texts]
    np.testing.assert_allclose(
        toxicity.toxicity_scores(to_binary_array(texts), network), expected, rtol=1e-3
    )


def test_peak_memory_is_bounded_for_very_long_word(network):
    texts = to_binary_array(["abcdefgh" * (1 << 20)])
    tracemalloc.start()
    toxicity.toxicity_scores(texts, network)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 << 20


def reference_embedding(text, model):
    tokens = [
        token.encode()
        for token in re.findall(
            r"[^\x00-/:-@\[-`{-\x7f]+|[!-/:-@\[-`{-~]+", text.lower()
        )
    ]
    vocabulary = model.vocabulary.to_pylist()
    counts = np.zeros(len(model.projection))
    last_seen = {}
    for position, token in enumerate(tokens):
        counts[[*vocabulary, token].index(token)] += 1
        counts[
            len(vocabulary)
            + 1
            + min(len(token), 23)
            + 24 * (token[0] < 128 and not token[:1].isalnum())
        ] += 1
        counts[
            len(vocabulary)
            + 49
            + min((position - last_seen.get(token, position)).bit_length(), 15)
        ] += 1
        last_seen[token] = position
    vector = np.sqrt(counts, dtype=np.float32) @ model.projection
    return vector / np.linalg.norm(vector)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in recurrent.init_weights(4, 3, rng).items()
    }
    vectors = rng.normal(size=(7, 4))
    windows = rng.integers(0, 7, (5, 6))
    labels = rng.random(6) < 0.5

    def compute_loss():
        logits = recurrent.window_logits(
            weights, recurrent.project_gate_inputs(weights, vectors), windows
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    d_weights, d_vectors = recurrent.compute_gradients(
        weights, vectors, windows, labels
    )
    for values, gradients in [
        (vectors, d_vectors),
        *[(weights[name], d_weights[name]) for name in weights],
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_single_insult_at_any_position(network):
    positions = [*range(60), 40_000]
    texts = [
        f"{prose(500, position)} GWUMPH! {prose(501, position % 3 * 9)}"
        for position in positions
    ]
    assert toxicity.toxicity_scores(to_binary_array(texts), network).min() > 0.5
    assert (
        toxicity.toxicity_scores(
            to_binary_array([prose(500, n_words) for n_words in positions]), network
        ).max()
        < 0.5
    )


def test_scores_out_of_vocabulary_words_by_subword_features(network):
    variant_score, unrelated_score = toxicity.toxicity_scores(
        to_binary_array(["zorbkins", "melodies"]), network
    )
    assert variant_score > unrelated_score


def test_learns_stem_from_unique_variants_in_few_long_texts():
    def make_text_with_stem(seed):
        return f"{prose(seed, 200)} zorbkin{seed} {prose(seed + 1000, 200)}"

    texts = to_binary_array(
        [
            *map(make_text_with_stem, range(15)),
            *[prose(seed, 400) for seed in range(100, 200)],
        ]
    )
    model = toxicity.fit_toxicity_model(
        Sample(texts, np.arange(len(texts)) < 15), steps=100
    )
    assert (
        toxicity.toxicity_scores(
            to_binary_array(map(make_text_with_stem, range(300, 330))), model
        ).min()
        > 0.5
    )
    assert (
        toxicity.toxicity_scores(
            to_binary_array([prose(seed, 400) for seed in range(400, 430)]), model
        ).max()
        < 0.5
    )


def test_toxicity_handles_edge_case_rows(spark, network):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (6, insulting(900)), (None, insulting(901))]
    )
    scored_df = toxicity.score_toxicity(
        docs_df.withColumn("toxicity", lit("old")), network
    )
    for text, score in collect_sorted_rows(scored_df.select("text", "toxicity")):
        assert score == pytest.approx(
            toxicity.toxicity_scores(to_binary_array([text]), network)[0], abs=1e-5
        )
        assert (score == 0) == (not (text or "").strip())
    assert_extra_columns_preserved(scored_df)
    assert_same_rows(
        toxicity.drop_toxic(docs_df, network).select("doc_id", "text"), EDGE_CASE_ROWS
    )


def test_blockwise_knn_scores_match_brute_force_search(neighbours, monkeypatch):
    monkeypatch.setattr(quality, "PRODUCTS_PER_BLOCK", 2000)
    texts = to_binary_array(
        [
            f"{prose(seed, seed % 70)} {junk(seed)[: seed % 200]}"
            for seed in range(1001, 1400, 3)
        ]
    )
    expected = []
    for text in texts.to_pylist():
        similarities = neighbours.vectors @ reference_embedding(
            text.decode(), neighbours
        )
        top_k_mask = (
            similarities
            >= sorted(similarities)[-quality.NUM_NEIGHBOURS] - quality.TIE_TOLERANCE
        )
        expected.append(
            np.average(neighbours.good[top_k_mask], weights=similarities[top_k_mask])
        )
    assert any(0.1 < score < 0.9 for score in expected)
    np.testing.assert_allclose(
        quality.quality_scores(texts, neighbours), expected, atol=1e-8
    )


def test_knn_includes_all_tied_neighbours():
    model = quality.fit_quality_model(
        Sample(
            to_binary_array(["same text"] * 4), np.array([True, False, False, False])
        )
    )
    assert quality.quality_scores(
        to_binary_array(["same text"]), model, neighbours=1
    ) == pytest.approx(0.25)


def test_quality_handles_edge_case_rows(spark, neighbours):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (8, junk(700)), (9, junk(701))]
    ).withColumn("quality", lit("old"))
    scored_df = quality.score_quality(docs_df, neighbours)
    scores = collect_sorted_rows(scored_df.select("doc_id", "quality"))
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3, 6, 8, 9)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        0,
        0,
    ]
    assert_extra_columns_preserved(scored_df)


def test_handles_empty_input_and_empty_training_sample(spark, network, neighbours):
    assert (
        quality.score_quality(
            toxicity.score_toxicity(make_documents_df(spark, []), network), neighbours
        ).collect()
        == []
    )
    texts = to_binary_array(["", "some words"])
    assert toxicity.toxicity_scores(
        texts, toxicity.fit_toxicity_model(EMPTY_SAMPLE)
    ).tolist() == [0, 0]
    assert quality.quality_scores(
        texts, quality.fit_quality_model(EMPTY_SAMPLE)
    ).tolist() == [0, 0]
