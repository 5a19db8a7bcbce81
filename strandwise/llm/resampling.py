"""Sample documents to match the distribution of a target corpus (importance resampling; Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood ratio, summed
from an array of per-bucket log ratios. Adding Gumbel noise and taking the top scores samples without replacement in
proportion to the likelihood ratio. Weights are fixed-point integers (thousandths), so sums are order-independent.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when, xxhash64

from strandwise.llm import texts
from strandwise.llm.radix_sort import radix_rank
from strandwise.sources.workspace import scratch_table

LOG_RATIO_SCALE = 1000
SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")


class HashedNgramFeatures(NamedTuple):
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``buckets`` with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def of(self, text_slice: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, as one pair of arrays per n, starting with unigrams."""
        data, offsets = texts.flatten_bytes(text_slice)
        words = texts.extract_byte_runs(
            _LOWERCASE_TABLE[data], offsets, texts.BYTE_CLASSES[data] == texts.WORD
        )
        text_indices = words.text_numbers
        distinct = words.distinct
        ids = words.ids
        starts, space = np.arange(len(text_indices)), pa.scalar(b" ", pa.large_binary())
        for n in range(1, self.max_words + 1):
            if n > 1:
                starts = starts[starts + n <= words.bounds[1:][text_indices[starts]]]
                ngram_words = [
                    words.distinct.take(words.ids[starts + i]) for i in range(n)
                ]
                ngrams = pc.binary_join_element_wise(
                    *ngram_words, space
                ).dictionary_encode()
                distinct = ngrams.dictionary
                ids = ngrams.indices.to_numpy()
            hashes = np.fromiter(
                map(zlib.crc32, distinct.to_numpy(zero_copy_only=False)),
                np.int64,
                len(distinct),
            )
            yield text_indices[starts], (hashes % self.buckets)[ids]


class BucketLogRatios(NamedTuple):
    """The target-to-source log probability ratio of each ``features`` bucket, scaled by ``LOG_RATIO_SCALE``."""

    features: HashedNgramFeatures
    values: np.ndarray


def count_feature_buckets(docs: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    """Count the features per hash bucket across all full texts. Each task emits at most one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text_slice in texts.text_slices(batch["text"]):
                for _, buckets in features.of(text_slice):
                    counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "size": counts[counts > 0]}
        )

    texts.limit_arrow_batches(docs.sparkSession)
    partial_counts_df = docs.select(
        texts.to_utf8_bytes("text").alias("text")
    ).mapInArrow(count_partition, "bucket long, size long")
    bucket_totals = partial_counts_df.groupBy("bucket").sum("size").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


def fit_log_ratios(
    docs: DataFrame,
    target_docs: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> BucketLogRatios:
    """Fit log ratios on every ``text`` of both corpora, with add-one smoothing. An empty corpus is treated as uniform."""
    source_counts, target_counts = (
        count_feature_buckets(df, features) + 1 for df in (docs, target_docs)
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return BucketLogRatios(
        features, np.floor(LOG_RATIO_SCALE * np.log(ratios)).astype(np.int64)
    )


def add_importance_weights(docs: DataFrame, log_ratios: BucketLogRatios) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns, computed over the full text without truncation.

    Null or empty text gets zeros. Duplicate rows are preserved, and empty input produces empty output. Existing
    columns with the same names are overwritten, and all others pass through. No shuffle is required.
    """

    def compute_weights(text_slice: pa.Array) -> pa.Array:
        counts = []
        weights = np.zeros(len(text_slice), np.int64)
        for text_indices, buckets in log_ratios.features.of(text_slice):
            counts.append(np.bincount(text_indices, minlength=len(text_slice)))
            np.add.at(weights, text_indices, log_ratios.values[buckets])
        return pa.StructArray.from_arrays(
            [counts[0], sum(counts), weights], _WEIGHT_COLUMNS
        )

    weight_struct = texts.map_texts(
        "text", compute_weights, ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
    )
    return docs.withColumns({name: weight_struct[name] for name in _WEIGHT_COLUMNS})


def draw(
    weighted_df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score`` and a 1-based ``rank`` (null unless sampled) to the output of :func:`add_importance_weights`.

    Among rows with at least ``min_words`` words, the top ``percent`` by score are sampled, rounding down. The noise
    depends only on ``seed`` and ``doc_id``, so reruns and task retries select the same sample. Ties go to the smaller
    id; null and non-integer ids sort last, in hash order. Duplicate rows are sampled separately, and empty input
    produces empty output. Existing ``score`` and ``rank`` columns are overwritten. All other columns are shuffled
    through the sort, so drop the text column first.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent!r}")
    id_hash = f"bigint(conv(left(sha2('{seed:d}:' || coalesce(string(doc_id), ''), 256), 8), 16, 10))"
    gumbel_noise = (
        f"floor(-{LOG_RATIO_SCALE}D * ln(-ln(({id_hash} + 0.5D) / {2**32}D)))"
    )
    output_cols = {
        "score": expr(f"weight + {gumbel_noise}"),
        "rank": lit(None).cast("long"),
    }
    scored_df = scratch_table(weighted_df.withColumns(output_cols))
    is_eligible = col("n_words") >= min_words

    numeric_id = col("doc_id").try_cast("long")
    sort_keys = [
        -col("score"),
        numeric_id.isNull(),
        coalesce(numeric_id, xxhash64("doc_id")),
    ]
    ranked_df = radix_rank(scored_df.filter(is_eligible), sort_keys)
    sampled_rank = when(col("rank") <= percent * ranked_df.count() // 100, col("rank"))
    return ranked_df.withColumn("rank", sampled_rank).union(
        scored_df.filter(~is_eligible)
    )
