"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from strandwise.llm import jobs, pii
from strandwise.llm.boosting import BoostedTrees
from strandwise.llm.pii_candidates import PII_KINDS, find_candidates
from strandwise.llm.pii_examples import (
    build_corpus_examples,
    generate_synthetic_examples,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
)
from tests.llm.unseen_sentences import load_held_out_sentences
from tests.support import assert_same_rows, collect_sorted_rows


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if PII_PATTERNS[kind][1](match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return pii.fit_span_model(
        build_corpus_examples(jobs.load(spark, data_dir, "documents"))
    )


def redact_texts(spark, model, texts):
    detected_df = pii.detect_pii(make_documents_df(spark, enumerate(texts)), model)
    return [
        text
        for _, text in collect_sorted_rows(
            detected_df.select("doc_id", pii.redact(col("text"), col("spans")))
        )
    ]


def test_report_matches_reference_patterns_and_does_not_flag_clean_texts(
    spark, data_dir
):
    report_df = jobs.personal_data(spark, data_dir)
    assert_no_python_udfs(report_df)
    texts = dict(
        collect_sorted_rows(
            jobs.load(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    rows = collect_sorted_rows(report_df)
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans, n_spans in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(
            spans.split(",")
        ) and 2 * n_spans == spans.count(":")
        assert (
            expected_spans
            or not spans
            or any(map(is_card, re.findall("[0-9]{16}", texts[doc_id])))
        )


def test_rule_based_spans_match_reference_on_fuzzed_and_edge_case_rows(spark, model):
    rng = random.Random(0)
    fragments = [
        *"0125. -+@_a(é😀\n",
        "a.b@c.d",
        "10.0.0.",
        "256",
        "4111 1111 1111 1111",
        "+1 202 555 0143",
        "0" * 10,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(400)],
    ]
    detected_df = pii.detect_pii(
        make_documents_df(spark, rows).withColumn("spans", lit(1)), model
    )
    rule_based_spans = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.certain],
        )
        for row in detected_df.collect()
    ]
    assert_same_rows(
        rule_based_spans, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )
    assert_extra_columns_preserved(detected_df)


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    expected_redactions = {
        "﻿😀 write to jo [at] example [dot] org today": "﻿😀 write to <EMAIL> today",
        "ring (202) 555-0143, or +1 (202) 555-0143.": "ring <PHONE>, or <PHONE>.",
        "my phone is 2025550143": "my phone is <PHONE>",
        "4111111111111112 4111111111111111": "4111111111111112 <CARD>",
        "from 2001:db8::8a2e:37 and 192[.]0[.]2[.]7": "from <IP> and <IP>",
        "192.0.2.1@example.org": "<EMAIL>",
    }
    clean_texts = [
        None,
        "",
        "order 2025550143",
        "at 12:30:45 on 2024-03-15",
        "version 1.2.3004.5",
        "look at notes.pdf",
    ]
    assert redact_texts(spark, model, [*expected_redactions, *clean_texts]) == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "wanted"
    )
    rows = pii.detect_pii(examples_df, model).collect()
    expected, predicted = (
        {
            (row.text, span.kind, span.start, span.end)
            for row in rows
            for span in row[col_index]
        }
        for col_index in (1, 2)
    )
    assert len(expected & predicted) > 0.93 * len(expected) and len(
        expected & predicted
    ) > 0.95 * len(predicted)


def test_model_generalizes_to_held_out_sentences_and_formats(spark, model):
    texts, labelled_spans = zip(*load_held_out_sentences())
    rows = pii.detect_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    predicted = {
        (row.doc_id, span.kind, span.start, span.end)
        for row in rows
        for span in row.spans
        if not span.certain
    }
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(labelled_spans) for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted))


def test_span_selection_matches_reference(spark, model):
    examples_df = generate_synthetic_examples(spark, 400, seed=2).select(
        "text", find_candidates(col("text")).alias("proposed")
    )
    rows = pii.detect_pii(examples_df, model).collect()
    candidates = [span for row in rows for span in row.proposed]
    features = np.hstack(
        [
            [span.features for span in candidates],
            model.cues.features([span.context for span in candidates]),
        ]
    )
    probabilities = iter(model.trees.probabilities(features))
    for row in rows:
        selected = [
            span
            for span in row.proposed
            if next(probabilities) >= model.thresholds[span.kind] or span.certain
        ]
        intervals = {(span.start, span.end) for span in selected}
        outermost = {
            (a, b)
            for a, b in intervals
            if sum(start <= a and b <= end for start, end in intervals) == 1
        }
        rule_based = {(span.start, span.end) for span in selected if span.certain}
        assert {(span.start, span.end) for span in row.spans} == outermost | rule_based


def test_corpus_examples_include_prose_and_only_unambiguous_hard_negatives(spark):
    hard_negative = "key 3f9a1234567890bc or 4111111111111112"
    mixed_text = "from a@b.co, 1234567890123456"
    texts = [
        "völlig harmlose wörter",
        hard_negative,
        mixed_text,
        "ring 020 7946 0958",
        "jo at example dot org",
        None,
    ]
    examples = build_corpus_examples(
        make_documents_df(spark, enumerate(texts)), count=50
    ).collect()
    assert collect_sorted_rows(row for row in examples if row.text in texts) == [
        (mixed_text, [("email", 5, 11)]),
        (hard_negative, []),
    ]
    assert sum("harmlose" in row.text for row in examples) > 10


def test_learns_context_cues_from_non_english_examples(spark):
    rng, rows = random.Random(0), []
    for word in rng.choices(["puhelin", "lasku"], k=400):
        spans = [("phone", len(word) + 1, len(word) + 10)] if word == "puhelin" else []
        rows.append((f"{word} {rng.randrange(10**8, 10**9)}", spans))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    finnish_model = pii.fit_span_model(spark.createDataFrame(rows, schema))
    assert redact_texts(
        spark, finnish_model, ["Puhelinnumero: 451234567", "Lasku 451234567"]
    ) == [
        "Puhelinnumero: <PHONE>",
        "Lasku 451234567",
    ]


def test_handles_long_character_runs_and_many_matches(spark, model):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 50_000 + "c",
        "é a@b.co" * 20_000,
    ]
    assert redact_texts(spark, model, texts) == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL>" * 20_000,
    ]


def test_handles_empty_inputs(spark, model):
    assert pii.detect_pii(make_documents_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="no candidate"):
        pii.fit_span_model(generate_synthetic_examples(spark, 0))


def test_boosted_trees_are_calibrated_and_match_sql_predictions(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9000, 3))
    true_probabilities = np.where((features[:, 0] > 2) ^ (features[:, 1] > 1), 0.8, 0.1)
    labels = rng.random(9000) < true_probabilities
    trees = BoostedTrees.fit(features[:6000], labels[:6000], 10, 2).calibrated(
        features[6000:], labels[6000:]
    )
    assert np.abs(trees.probabilities(features) - true_probabilities).mean() < 0.02
    features_df = spark.createDataFrame(pa.table({"features": features[:200].tolist()}))
    np.testing.assert_allclose(
        features_df.selectExpr(trees.sql("features")).toArrow()[0],
        trees.probabilities(features[:200]),
    )
