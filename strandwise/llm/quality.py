"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented as a vector of term weights. The terms are the tokens with the highest document frequency,
the lengths of words and punctuation runs, and the distances between repeated tokens; the last two are
language-independent. Texts are compared in the space spanned by the labelled sample's top singular vectors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandwise.functions.batches import sorted_unique
from strandwise.llm.texts import (
    BYTE_CLASSES,
    SYMBOL,
    Tokens,
    map_texts,
    text_slices,
    tokenize,
)
from strandwise.llm.training import Sample

VOCABULARY_SIZE = 1024
LATENT_DIMENSIONS = 64
NUM_NEIGHBOURS = 7
PRODUCTS_PER_BLOCK = 1 << 21
# Treat similarities within this tolerance as tied, so rounding error does not decide between equal neighbours.
TIE_TOLERANCE = 1e-9

_LENGTH_BUCKETS = 24
_DISTANCE_BUCKETS = 16


class QualityModel(NamedTuple):
    """A fitted model. ``projection`` maps term weights into the space of the labelled, unit-length ``vectors``."""

    vocabulary: pa.Array
    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray


def fit_quality_model(
    sample: Sample,
    vocabulary_size: int = VOCABULARY_SIZE,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit the latent space on a labelled sample and embed its texts. Label 1 means good quality.

    The model stores ``dimensions`` values per term and per text, so the sample size limit also bounds the model size.
    """
    tokens = tokenize(sample.texts, symbols=True)
    n_distinct = max(len(tokens.distinct), 1)
    doc_freq = np.bincount(
        sorted_unique(tokens.text_numbers * n_distinct + tokens.ids) % n_distinct
    )
    vocabulary = tokens.distinct.take(
        np.argsort(-doc_freq, kind="stable")[:vocabulary_size]
    )

    weights = np.concatenate(
        [
            _compute_term_weights(texts, vocabulary)
            for texts in text_slices(sample.texts)
        ]
    )
    idf = 1 + np.log(
        (1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)), dtype=np.float32
    )
    weights = _normalize_rows(weights * idf)
    components = np.linalg.eigh((weights.T @ weights).astype(float)).eigenvectors[
        :, -dimensions:
    ]
    return QualityModel(
        vocabulary,
        idf[:, None] * components,
        _normalize_rows(weights @ components),
        sample.positive.astype(float),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add a ``quality`` column: the fraction of nearest neighbours labelled good, weighted by cosine similarity.

    Each full text is compared with every labelled vector. Vectors tied with the k-th neighbour also vote, and
    vectors without positive similarity never do. The score is 0 when there are no votes, which includes null or
    empty text and an empty model. An existing ``quality`` column is overwritten, and all other columns pass through.
    Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            quality_scores(texts, QualityModel(*broadcast_model.value), neighbours)
        )

    return docs.withColumn("quality", map_texts("text", score_batch, "double"))


def embed(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Return the unit-length embedding of each text, or a zero vector for a text without tokens."""
    return _normalize_rows(
        _compute_term_weights(texts, model.vocabulary) @ model.projection
    )


def quality_scores(
    texts: pa.Array, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> np.ndarray:
    """Compute the scores described in :func:`score_quality` for one slice of texts."""
    scores = np.zeros(len(texts))
    n_labelled = len(model.vectors)
    if not n_labelled:
        return scores
    embeddings = embed(texts, model)
    kth = -min(neighbours, n_labelled)
    block_size = max(PRODUCTS_PER_BLOCK // n_labelled, 1)
    for start in range(0, len(texts), block_size):
        similarities = embeddings[start : start + block_size] @ model.vectors.T
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - TIE_TOLERANCE,
            TIE_TOLERANCE,
        )
        votes = np.where(similarities >= threshold, similarities, 0)
        scores[start : start + block_size] = (
            votes @ model.good / np.maximum(votes.sum(axis=1), TIE_TOLERANCE)
        )
    return scores.round(9)


def _compute_term_weights(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts, under which cosine similarity is independent of text length."""
    tokens = tokenize(texts, symbols=True)
    text_indices = tokens.text_numbers
    vocab_ids = (
        pc.index_in(tokens.distinct, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )
    first_bytes = np.frombuffer(
        b"".join(pc.binary_slice(tokens.distinct, 0, 1).to_pylist()), np.uint8
    )
    shape_ids = np.minimum(
        pc.binary_length(tokens.distinct), _LENGTH_BUCKETS - 1
    ) + _LENGTH_BUCKETS * (BYTE_CLASSES[first_bytes] == SYMBOL)

    def compute_sqrt_counts(term_ids: np.ndarray, n_terms: int) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_terms + term_ids, minlength=len(texts) * n_terms
        )
        return np.sqrt(counts.reshape(-1, n_terms), dtype=np.float32)

    return np.hstack(
        [
            compute_sqrt_counts(vocab_ids[tokens.ids], len(vocabulary) + 1),
            compute_sqrt_counts(shape_ids[tokens.ids], 2 * _LENGTH_BUCKETS),
            compute_sqrt_counts(
                _repeat_distance_buckets(tokens, text_indices), _DISTANCE_BUCKETS
            ),
        ]
    )


def _repeat_distance_buckets(tokens: Tokens, text_indices: np.ndarray) -> np.ndarray:
    """Bucket each token by the bit length of the distance to its previous occurrence in the text, or 0 if none."""
    order = np.argsort(tokens.ids, kind="stable")
    is_repeat = (np.diff(tokens.ids[order]) == 0) & (np.diff(text_indices[order]) == 0)
    bit_lengths = np.zeros(len(order), np.int64)
    bit_lengths[order[1:][is_repeat]] = np.frexp(np.diff(order)[is_repeat])[1]
    return np.minimum(bit_lengths, _DISTANCE_BUCKETS - 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
