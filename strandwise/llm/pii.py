"""Detection and redaction of PII: email addresses, IP addresses, card numbers and phone numbers.

Candidate generators favor recall over precision. Candidates that are valid in a standard format are always
accepted. Boosted trees score the rest on their format and context words, with a threshold per kind.
Inference uses only built-in Spark functions and runs row by row, without a shuffle.
"""

import codecs
import json
import sys
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    expr,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from strandwise.llm.boosting import BoostedTrees
from strandwise.llm.expressions import let, cumulative_scan
from strandwise.llm.pii_candidates import PII_KINDS, find_candidates, kind_name
from strandwise.llm.pii_cues import PROXIMITY_WEIGHTS, Cues
from strandwise.sources.workspace import scratch_table

MAX_TRAINING_CANDIDATES = 50_000
TARGET_PRECISION = 0.98
NUM_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with learned cues, calibrated trees and a probability threshold for each of ``PII_KINDS``."""

    cues: Cues
    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_span_model(
    examples: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train the span classifier on at most ``max_candidates`` candidates from ``text``, sampled by hash.

    A candidate is positive if it exactly matches one of the row's ``spans``, which have ``kind``, ``start`` and
    ``end``. Candidates that are only part of such a span are excluded. The trees are trained on all but the last of
    ``NUM_FOLDS`` folds, using out-of-fold cue features so that they learn how reliable cues are on unseen data. The
    last fold is held out to calibrate the probabilities and to select, per kind, the lowest threshold of at least
    0.5 that reaches ``precision``. If no threshold does, only ``certain`` spans of that kind are detected.
    """
    candidates = examples.select(
        xxhash64("text").alias("draw"), "spans", inline(find_candidates(col("text")))
    )
    kind = kind_name(col("kind"))
    start = col("start")
    end = col("end")
    same_kind_spans = F.filter("spans", lambda span: span["kind"] == kind)
    is_match = exists(
        same_kind_spans, lambda span: (span["start"] == start) & (span["end"] == end)
    )
    is_contained = exists(
        same_kind_spans, lambda span: (span["start"] <= start) & (span["end"] >= end)
    )
    labelled = candidates.filter(is_match.eqNullSafe(is_contained)).withColumn(
        "right", coalesce(is_match, lit(False))
    )
    sampled = (
        scratch_table(labelled.drop("spans"))
        .orderBy("draw", "start", "features")
        .limit(max_candidates)
    )
    # Collect arrays as strings, which take a fraction of the driver memory that lists would.
    context_expr = "transform(context, side -> array_join(side, ',')) AS context"
    rows = sampled.selectExpr(
        "right",
        "kind",
        "certain",
        "draw",
        "to_json(features) AS features",
        context_expr,
    ).collect()
    if not rows:
        raise ValueError("the examples hold no candidate to learn from")
    labels, kinds, certain, text_hashes = map(np.array, zip(*[row[:4] for row in rows]))
    format_features = np.stack([np.int16(json.loads(row.features)) for row in rows])
    contexts = [
        [tuple(map(sys.intern, filter(None, side.split(",")))) for side in row.context]
        for row in rows
    ]

    folds = text_hashes % NUM_FOLDS
    features = np.pad(format_features, [(0, 0), (0, len(PROXIMITY_WEIGHTS))])
    holdout = folds == NUM_FOLDS - 1
    for fold_mask in (folds == fold for fold in range(NUM_FOLDS)):
        train_mask = ~(fold_mask | holdout)
        cues = Cues.fit(
            list(compress(contexts, train_mask)), kinds[train_mask], labels[train_mask]
        )
        features[fold_mask, format_features.shape[1] :] = cues.features(
            list(compress(contexts, fold_mask))
        )
    trees = BoostedTrees.fit(features[~holdout], labels[~holdout]).calibrated(
        features[holdout], labels[holdout]
    )
    probs = trees.probabilities(features)
    kind_masks = [
        holdout & ~certain & (kinds == kind) for kind in range(len(PII_KINDS))
    ]
    return SpanModel(
        cues,
        trees,
        tuple(
            _select_threshold(probs[mask], labels[mask], precision)
            for mask in kind_masks
        ),
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII ``spans`` found in each row's full ``text``, sorted by start and then in ``PII_KINDS`` order.

    Each span has a ``kind``, a half-open code point range from ``start`` to ``end``, a ``probability``, and a
    ``certain`` flag for spans identified by format alone. Spans flagged ``certain`` are always kept, even if they
    overlap; any other span is dropped if a single span already covers it. Null or empty text has no spans, and
    rows are processed independently. An existing ``spans`` column is replaced, and all other columns pass through.
    Empty input gives empty output.
    """
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    scored_sql = f"""transform(spans, it -> struct(it.start, it.end, it.kind, it.certain,
                                               {model.trees.sql("it.features")} AS probability))"""
    selected_sql = f"filter({scored_sql}, it -> it.certain OR it.probability >= array({thresholds})[it.kind])"

    def add_cue_features(span: Column) -> Column:
        return span.withField(
            "features", concat(span["features"], model.cues.column(span["context"]))
        )

    return (
        docs.withColumn(
            "spans",
            transform(find_candidates(coalesce("text", lit(""))), add_cue_features),
        )
        .withColumn("spans", expr(selected_sql))
        .withColumn("spans", _sort_spans(_drop_nested_spans(col("spans"))))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span, or each run of overlapping spans, with a placeholder such as ``<EMAIL>``."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_span), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    # UTF-32 has four bytes per code point, so slicing does not need to scan from the start of the text.
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= precision:
            return threshold
    return 2.0


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element *n* is the maximum end offset of the first *n* spans."""
    return cumulative_scan(concat(array(lit(0)), spans["end"]), greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
            span.alias("span"),
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
            ),
        )

    return let(sort_array(transform(spans, with_sort_key))["span"], keep_outermost)


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            span["kind"],
            span.withField("kind", kind_name(span["kind"])).alias("span"),
        )

    return sort_array(transform(spans, with_sort_key))["span"]
