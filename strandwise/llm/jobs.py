"""Jobs that run each operator over a full table in ``<data_dir>`` and return a compact report.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Reports contain counts and SHA-256 digests
instead of long outputs, so that runs can be compared row by row.
"""

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from strandwise.llm import (
    alignment,
    bpe,
    pii,
    quality,
    quality_rules,
    resampling,
    simhash,
    toxicity,
)
from strandwise.llm.chat import format_chats
from strandwise.llm.decontamination import find_contamination
from strandwise.llm.exact_dedup import exact_duplicate_groups
from strandwise.llm.line_dedup import drop_repeated_lines
from strandwise.llm.pii_candidates import PII_KINDS
from strandwise.llm.pii_examples import build_corpus_examples
from strandwise.llm.texts import to_utf8_bytes
from strandwise.llm.tokenizer_pair import TokenizerPair
from strandwise.llm.training import Sample, held_out, collect_labelled_sample
from strandwise.llm.urls import apply_url_rules, build_rule_table
from strandwise.sources.workspace import scratch_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Default URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the BPE rank file at ``path``, which defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def training_sample(
    spark: SparkSession, data_dir: str, label: str, **sample_limits: int
) -> Sample:
    """Sample the labelled documents outside the holdout set, limited by ``rows_per_label`` and ``max_bytes``."""
    labels = load(spark, data_dir, "labels").filter(~held_out())
    return collect_labelled_sample(
        load(spark, data_dir, "documents"), labels, label, **sample_limits
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    docs = load(spark, data_dir, "documents")
    output_cols = ["n_tokens", "packed_ids", "decoded"]
    return bpe.encode(docs, load_vocabulary(vocabulary_path), output_cols).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its transitive near-duplicate cluster."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_transcripts(
    spark: SparkSession, data_dir: str, tools: Mapping[str, dict] | None = None
) -> DataFrame:
    """Return each conversation as canonical JSON, with tool calls linked, ordered and validated against ``tools``."""
    return format_chats(load(spark, data_dir, "conversations"), tools or {})


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Pages that match no rule are allowed."""
    return apply_url_rules(
        load(spark, data_dir, "pages"), build_rule_table(spark, rules)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's standard-format PII, plus a list of all detected spans."""
    docs = load(spark, data_dir, "documents")
    detected = pii.detect_pii(docs, pii.fit_span_model(build_corpus_examples(docs)))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    digest = sha2(format_spans(certain_spans), 256).alias("base_sha256")
    span_cols = format_spans(col("spans")).alias("spans"), size("spans").cast(
        "long"
    ).alias("n_spans")
    return detected.select("doc_id", *map(count_spans, PII_KINDS), digest, *span_cols)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest ID is kept."""
    groups = exact_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = toxicity.THRESHOLD,
    **sample_limits: int,
) -> DataFrame:
    """Score each document's toxicity with a network trained on a :func:`training_sample` within ``sample_limits``."""
    model = toxicity.fit_toxicity_model(
        training_sample(spark, data_dir, "toxic", **sample_limits)
    )
    return _select_predictions(
        toxicity.score_toxicity(load(spark, data_dir, "documents"), model),
        "toxicity",
        threshold,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    matches = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = QUALITY_THRESHOLD,
    **sample_limits: int,
) -> DataFrame:
    """Score each document's quality by nearest-neighbour vote over a :func:`training_sample` within ``sample_limits``."""
    model = quality.fit_quality_model(
        training_sample(spark, data_dir, "quality", **sample_limits)
    )
    return _select_predictions(
        quality.score_quality(load(spark, data_dir, "documents"), model),
        "quality",
        threshold,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, with a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(to_utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the risk-calibrated rules for its language."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", *quality_rules.STRATA_COLUMNS
    )
    metrics = scratch_table(quality_rules.measure(docs).drop("text"))
    cutoffs = quality_rules.calibrate(metrics, load(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality_rules.apply_cutoffs(metrics, cutoffs)
    return verdicts.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output for each document, and score its linked token IDs by corpus frequency.

    ``ALIGNED_FILES`` are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair.read(
        *[os.path.join(directory, name) for name in ALIGNED_FILES]
    )
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned = alignment.align(
        load(spark, data_dir, "documents"),
        tokenizers,
        [*count_cols, "links", "listing"],
    )
    digest_expr = "if(n_groups = 0, '', sha2(listing, 256)) AS groups_sha256"
    materialized = scratch_table(
        aligned.selectExpr("doc_id", *count_cols, "links", digest_expr)
    )
    scored = alignment.score_links(
        materialized, alignment.count_links(materialized, tokenizers), tokenizers
    )
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if it is in the weighted 10% sample."""
    docs = load(spark, data_dir, "documents")
    weighted = resampling.add_importance_weights(
        docs, resampling.fit_log_ratios(docs, load(spark, data_dir, "benchmark"))
    )
    return resampling.draw(
        weighted.select("doc_id", "n_words", "n_features", "weight")
    ).drop("n_words")


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), col(score_col).alias("score"), predicted
    )
