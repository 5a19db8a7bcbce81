"""Toxicity scoring with a recurrent network over overlapping sliding windows of a text.

Each word is represented by two vectors: a learned word embedding and a sum of character n-gram
embeddings, which also covers out-of-vocabulary spellings. A document's score is the maximum over its
windows, so a single toxic passage is detected regardless of document length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from strandwise.functions.batches import sorted_unique
from strandwise.llm import recurrent
from strandwise.llm.texts import Tokens, map_texts, ragged_range, tokenize
from strandwise.llm.training import Sample

THRESHOLD = 0.5
WINDOW_WORDS = 32
WINDOW_STRIDE = 24
WINDOWS_PER_BLOCK = 1024
WORDS_PER_BLOCK = 1 << 13
BYTES_PER_BLOCK = 1 << 17

VOCABULARY_SIZE = 1 << 16
MIN_DOCUMENT_FREQUENCY = 2
NGRAM_BYTES = (5, 7)
NGRAM_BITS = 18
EMBEDDING_DIM = 8
HIDDEN_DIM = 8

TRAINING_STEPS = 400
TEXTS_PER_LABEL = 16
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.5
WORD_DROPOUT = 0.1
PRIOR_TEXTS = 20

# Reserved rows of the word embedding matrix. A vocabulary word's row is its index plus two.
_PADDING, _UNKNOWN = range(2)


class ToxicityModel(NamedTuple):
    """The ``vocabulary``, the word and hashed n-gram embeddings, and the ``network`` weights."""

    vocabulary: pa.Array
    words: np.ndarray
    ngrams: np.ndarray
    network: recurrent.Weights


def toxicity(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, or 0 if it is null or has no words.

    The model is broadcast. The constants above limit its size to about 12 MB, excluding vocabulary strings.
    """
    bc_model = spark.sparkContext.broadcast(tuple(model))
    return map_texts(
        text,
        lambda texts: pa.array(toxicity_scores(texts, ToxicityModel(*bc_model.value))),
        "double",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a :func:`toxicity` column computed from ``text``. Empty input yields empty output.

    An existing column of that name is replaced, and all others pass through.
    """
    return docs.withColumn("toxicity", toxicity(docs.sparkSession, "text", model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose :func:`toxicity` is below ``threshold``. Rows are scored independently and not modified."""
    return docs.filter(toxicity(docs.sparkSession, "text", model) < threshold)


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Compute :func:`toxicity` for one slice of texts."""
    tokens = tokenize(texts)
    words, rows = _build_word_lookup(tokens, model.vocabulary)
    windows, text_offsets = _build_windows(tokens, np.arange(len(texts)))
    max_logits = np.maximum.reduceat(
        _compute_logits(model, _embed_words(model, words, rows), windows), text_offsets
    )
    return np.where(
        np.diff(tokens.bounds) > 0, recurrent.sigmoid(max_logits.astype(float)), 0.0
    )


def fit_toxicity_model(
    sample: Sample, steps: int = TRAINING_STEPS, seed: int = 0
) -> ToxicityModel:
    """Train on a sample where label 1 is toxic. If either class has no words, the model always predicts 0.

    Labels are per document. Each step scores all windows of a class-balanced batch and trains on each text's
    highest-scoring window. Any part of a non-toxic text is non-toxic, so truncated copies of those windows
    are added as short-text examples. The learning rate decays linearly to zero over ``steps``.
    """
    rng = np.random.default_rng(seed)
    tokens = tokenize(sample.texts)
    model = _init_model(tokens, sample.positive, rng)
    by_class = [
        np.flatnonzero((sample.positive == label) & (np.diff(tokens.bounds) > 0))
        for label in (False, True)
    ]
    if not all(map(len, by_class)):
        model.network["bias"][:] = -np.inf
        return model

    words, rows = _build_word_lookup(tokens, model.vocabulary)
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in model.network.items()
    }
    class_batches = [
        np.resize(rng.permutation(indices), (steps, TEXTS_PER_LABEL))
        for indices in by_class
    ]
    for step, batch in enumerate(np.hstack(class_batches), start=1):
        top_windows = _select_most_toxic_windows(
            model, words, rows, *_build_windows(tokens, batch)
        )
        labels = sample.positive[batch]
        padding_mask = np.arange(1, WINDOW_WORDS + 1)[
            :, None
        ] > WINDOW_WORDS ** rng.random(TEXTS_PER_LABEL)
        truncated = np.where(padding_mask, len(words) - 1, top_windows[:, ~labels])
        labels = np.append(labels, labels[~labels])
        word_ids, windows = np.unique(
            np.hstack([top_windows, truncated]), return_inverse=True
        )
        batch_rows = np.where(
            rng.random(len(word_ids)) < WORD_DROPOUT,
            np.minimum(rows[word_ids], _UNKNOWN),
            rows[word_ids],
        )
        embeddings = _embed_words(model, words.take(word_ids), batch_rows)
        network_grads, embedding_grads = recurrent.compute_gradients(
            model.network, embeddings, windows, labels
        )

        lr_decay = 1 - (step - 1) / steps
        _adam_update(
            model.network, network_grads, moments, step, lr_decay * LEARNING_RATE
        )
        # Plain SGD keeps embedding updates proportional to word frequency, which avoids overfitting rare words.
        word_updates, ngram_updates = np.hsplit(
            -lr_decay * EMBEDDING_LEARNING_RATE * embedding_grads, 2
        )
        np.add.at(model.words, batch_rows, word_updates)
        ngram_updates = ngram_updates * _ngram_weights(words.take(word_ids))
        for buckets, word_idx in _iter_ngram_buckets(words.take(word_ids)):
            np.add.at(
                model.ngrams,
                np.stack(buckets),
                np.stack([ngram_updates[word_idx]] * len(buckets)),
            )
    return model


def _init_model(
    tokens: Tokens, positive: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    """Initialise word and n-gram embeddings from :func:`_smoothed_log_odds` to guide the initial window selection."""
    num_distinct = max(len(tokens.distinct), 1)
    text_indices, token_ids = np.divmod(
        sorted_unique(tokens.text_numbers * num_distinct + tokens.ids), num_distinct
    )
    doc_freq = np.bincount(token_ids)
    toxic_freq = np.bincount(token_ids, positive[text_indices])
    vocab_ids = np.argsort(-doc_freq, kind="stable")[:VOCABULARY_SIZE]
    vocab_ids = vocab_ids[doc_freq[vocab_ids] >= MIN_DOCUMENT_FREQUENCY]
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    word_embeddings = np.zeros((len(vocab_ids) + 2, EMBEDDING_DIM), np.float32)
    word_embeddings[2:, 0] = _smoothed_log_odds(
        toxic_freq[vocab_ids], doc_freq[vocab_ids], base_rate
    )
    ngram_embeddings = np.zeros((1 << NGRAM_BITS, EMBEDDING_DIM), np.float32)
    ngram_embeddings[:, 0] = _smoothed_log_odds(
        *_sum_by_ngram_bucket(tokens.distinct, toxic_freq, doc_freq), base_rate
    )
    network = recurrent.init_weights(2 * EMBEDDING_DIM, HIDDEN_DIM, rng)
    # Positive log-odds must raise a window's logit from the start, or toxic windows might never be selected.
    network["input"][-1, :, ::EMBEDDING_DIM] = network["heads"][:, None, :, -1]
    return ToxicityModel(
        tokens.distinct.take(vocab_ids), word_embeddings, ngram_embeddings, network
    )


def _smoothed_log_odds(
    toxic: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute smoothed log-odds against ``base_rate`` for features seen ``total`` times, ``toxic`` in toxic texts.

    Returns zero for features that are not statistically significant under a Chernoff bound over all features.
    Otherwise the network would overfit to rare words that happen to occur in a small sample's few toxic texts.
    """
    classes = [(toxic, base_rate), (total - toxic, 1 - base_rate)]
    llr = sum(
        count * np.log(np.maximum(count, 1) / (np.maximum(total, 1) * prior))
        for count, prior in classes
    )
    toxic_weight, non_toxic_weight = (
        count / prior + PRIOR_TEXTS for count, prior in classes
    )
    return np.where(
        llr > np.log1p(np.count_nonzero(total)),
        np.log(toxic_weight / non_toxic_weight),
        0,
    )


def _sum_by_ngram_bucket(words: pa.Array, *counts: np.ndarray) -> np.ndarray:
    """Sum each array of per-word counts by n-gram hash bucket."""
    totals = np.zeros((len(counts), 1 << NGRAM_BITS))
    for buckets, word_idx in _iter_ngram_buckets(words):
        for total, count in zip(totals, counts):
            total += sum(
                np.bincount(bucket_ids, count[word_idx], len(total))
                for bucket_ids in buckets
            )
    return totals


def _adam_update(
    weights: recurrent.Weights,
    grads: recurrent.Weights,
    moments: dict,
    step: int,
    lr: float,
) -> None:
    for name, grad in grads.items():
        mean, mean_square = moments[name]
        mean += 0.1 * (grad - mean)
        mean_square += 0.01 * (grad**2 - mean_square)
        weights[name] -= (
            lr
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-8)
        )


def _build_word_lookup(
    tokens: Tokens, vocabulary: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words followed by an empty padding word, and the embedding row of each."""
    rows = (
        pc.add(pc.index_in(tokens.distinct, vocabulary), 2)
        .fill_null(_UNKNOWN)
        .to_numpy()
    )
    return pa.concat_arrays(
        [tokens.distinct, pa.array([b""], tokens.distinct.type)]
    ), np.append(rows, _PADDING)


def _build_windows(
    tokens: Tokens, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given texts' sliding windows as columns of word ids, and the index of each text's first column."""
    starts = tokens.bounds[text_indices]
    ends = tokens.bounds[text_indices + 1]
    counts = (
        1
        + (np.maximum(ends - starts - WINDOW_WORDS, 0) + WINDOW_STRIDE - 1)
        // WINDOW_STRIDE
    )
    positions = (
        np.repeat(starts, counts)
        + WINDOW_STRIDE * ragged_range(counts)
        + np.arange(WINDOW_WORDS)[:, None]
    )
    in_bounds = positions < np.repeat(ends, counts)
    windows = np.full(positions.shape, len(tokens.distinct))
    windows[in_bounds] = tokens.ids[positions[in_bounds]]
    return windows, np.cumsum(counts) - counts


def _iter_ngram_buckets(
    words: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield, block by block, the hash buckets of the n-grams starting at each byte and that byte's word index.

    Each word is prefixed with a space and padded with trailing zeros. A very long word spans several blocks.
    """
    padding = bytes(max(NGRAM_BYTES))
    hash_multiplier = np.uint64(0x9E3779B97F4A7C15)
    for word_offset in range(0, len(words), WORDS_PER_BLOCK):
        block = words[word_offset : word_offset + WORDS_PER_BLOCK]
        ends = np.cumsum(pc.binary_length(block).to_numpy() + 1)
        data = np.frombuffer(
            b" " + (padding + b" ").join(block.to_pylist()) + bytes(8), np.uint8
        )
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        for start in range(0, ends[-1], BYTES_PER_BLOCK):
            word_idx = np.repeat(
                np.arange(len(block)),
                np.diff(np.clip(ends, start, start + BYTES_PER_BLOCK), prepend=start),
            )
            packed = uint64_view[
                start + np.arange(len(word_idx)) + len(padding) * word_idx
            ]
            hashes = [
                (packed & (256**size - 1)) * hash_multiplier >> (64 - NGRAM_BITS)
                for size in NGRAM_BYTES
            ]
            yield [
                bucket_ids.astype(np.int64) for bucket_ids in hashes
            ], word_offset + word_idx


def _ngram_weights(words: pa.Array) -> np.ndarray:
    """Return the length normalisation factor for each word's summed n-gram embeddings."""
    return ((pc.binary_length(words).to_numpy() + 1)[:, None] ** -0.5).astype(
        np.float32
    )


def _embed_words(model: ToxicityModel, words: pa.Array, rows: np.ndarray) -> np.ndarray:
    ngram_sums = np.zeros((len(words), EMBEDDING_DIM), np.float32)
    for buckets, word_idx in _iter_ngram_buckets(words):
        starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
        ngram_sums[word_idx[starts]] += np.add.reduceat(
            sum(model.ngrams.take(ids, axis=0) for ids in buckets), starts
        )
    return np.hstack([model.words[rows], ngram_sums * _ngram_weights(words)])


def _compute_logits(
    model: ToxicityModel, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    gate_inputs = recurrent.project_gate_inputs(model.network, embeddings)
    blocks = np.split(
        windows, range(WINDOWS_PER_BLOCK, windows.shape[1], WINDOWS_PER_BLOCK), axis=1
    )
    return np.concatenate(
        [recurrent.window_logits(model.network, gate_inputs, block) for block in blocks]
    )


def _select_most_toxic_windows(
    model: ToxicityModel,
    words: pa.Array,
    rows: np.ndarray,
    windows: np.ndarray,
    text_offsets: np.ndarray,
) -> np.ndarray:
    word_ids, reindexed_windows = np.unique(windows, return_inverse=True)
    logits = _compute_logits(
        model,
        _embed_words(model, words.take(word_ids), rows[word_ids]),
        reindexed_windows,
    )
    return windows[
        :,
        text_offsets
        + [text_logits.argmax() for text_logits in np.split(logits, text_offsets[1:])],
    ]
