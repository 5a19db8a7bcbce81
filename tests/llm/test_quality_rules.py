"""Test quality rules against reference implementations. All text, including the low-quality text, is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr, lit

from strandwise.llm import jobs, jobs_sql, quality_rules
from strandwise.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    binomial_upper_bound,
    calibrate,
    measure,
)
from strandwise.llm.text_counts import COUNT_DESCRIPTIONS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
)
from tests.support import assert_matches_sql, collect_sorted_rows

TEXT_FRAGMENTS = [
    "a",
    "b",
    "a b",
    " ",
    " ",
    "\n",
    "\n",
    "\r\n",
    "\x0b",
    "\xa0",
    "É",
    "Q#",
    "<|>",
    "😀",
    "a a a a a ",
]
TWO_RULES = (Rule("first", "x", 1.0, 0.5), Rule("second", "y", 1.0, 0.5))


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    char_counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(re.findall("[A-Z]", text)),
    )
    adjacent_repeats = sum(left == right for left, right in pairwise(words))
    return (
        len(words),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        adjacent_repeats,
    )


def test_counts_match_reference(spark):
    rows = EDGE_CASE_ROWS + [
        (seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 70)))
        for seed in range(100, 500)
    ]
    metrics_df = measure(
        make_documents_df(spark, rows).withColumn("n_words", lit("replaced"))
    )
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert collect_sorted_rows(
        metrics_df.select("doc_id", *COUNT_DESCRIPTIONS)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 90), (3, 40), (39, 40), (400, 1000)]
)
def test_binomial_tail_at_upper_bound_equals_alpha(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.0125)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.0125, rel=1e-9)
    assert (
        binomial_upper_bound(trials, trials, 0.0125)
        == binomial_upper_bound(0, 0, 0.0125)
        == 1
    )


def test_true_risk_is_within_limit_in_every_stratum(spark):
    """Good documents have uniform signals, so the true risk is known. Bad ones overlap, so stricter cutoffs always catch more."""
    stratum_expr = (
        "CASE WHEN id < 30 THEN 'rare' WHEN id % 3 > 0 THEN string(id % 40) END AS lang"
    )
    labelled_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        stratum_expr,
        "50 AS n_words",
        "0 AS n_repeat_words",
        "int(id % 7 > 0) AS quality",
        "rand(2) AS y",
    )
    labelled_df = labelled_df.withColumn("x", expr("rand(1) + 0.4 * (1 - quality)"))
    cutoffs_df = calibrate(
        labelled_df.union(labelled_df),
        labelled_df.union(labelled_df),
        rules=TWO_RULES,
        risk=0.1,
    )
    rows = cutoffs_df.collect()
    assert {row.stratum for row in rows} == {
        "[null]",
        *[f'["{number}"]' for number in range(40)],
    }
    for row in rows:
        assert (
            0.02
            < 1 - min(row.cutoffs.first, 1) * min(row.cutoffs.second, 1)
            <= row.risk_bound
            <= 0.1
        )
        assert row.risk_bound == pytest.approx(
            binomial_upper_bound(row.rejected, row.n_good, 0.05 / 42)
        )

    verdicts_df = apply_cutoffs(labelled_df, cutoffs_df, rules=TWO_RULES).filter(
        "crc32(binary(string(doc_id))) % 4 != 0"
    )
    rejected_by_stratum = verdicts_df.filter("NOT kept").groupBy(
        expr("to_json(array(lang))")
    )
    rejected_counts_df = rejected_by_stratum.agg(
        expr("count_if(quality = 1)"), expr("count_if(quality = 0)")
    )
    assert collect_sorted_rows(rejected_counts_df) == collect_sorted_rows(
        (row.stratum, row.rejected, row.caught) for row in rows
    )


def test_redundant_rule_uses_no_risk_budget(spark):
    labelled_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "50 AS n_words",
        "0 AS n_repeat_words",
        "int(id % 7 > 0) AS quality",
        "rand(2) AS y",
    )
    labelled_df = labelled_df.withColumn("x", expr("0.6 * (1 - quality)"))
    [row] = calibrate(
        labelled_df, labelled_df, strata=(), rules=TWO_RULES, risk=0.2
    ).collect()
    assert row.caught == row.n_bad > 0 and row.rejected == 0 and row.cutoffs.second == 1


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_only_base_rules_apply_with_insufficient_labels(spark, rows):
    metrics_df = measure(
        make_documents_df(spark, rows).withColumns(
            {"kept": lit("replaced"), "stratum": lit(1)}
        )
    )
    labels_df = spark.createDataFrame(
        [(6, 1), (6, 0), (None, 1), (7, None)], "doc_id long, quality int"
    )
    verdicts_df = apply_cutoffs(
        metrics_df, calibrate(metrics_df, labels_df, strata=()), strata=()
    )
    expected = [
        (doc_id, reference_counts(text or "")[0] >= 10, []) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        verdicts_df.select("doc_id", "kept", "failed_rules")
    ) == collect_sorted_rows(expected)
    if rows:
        assert_extra_columns_preserved(verdicts_df)


def test_report_matches_sql_and_rejects_low_quality_documents(spark, data_dir):
    report_df = jobs.quality_verdicts(spark, data_dir)
    assert_matches_sql(
        report_df.drop("kept", "failed_rules"), jobs_sql.QUALITY_COUNTS, data_dir
    )
    labelled_df = report_df.join(jobs.load(spark, data_dir, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    english_df = labelled_df.join(
        jobs.load(spark, data_dir, "documents").filter("lang = 'en'"), "doc_id"
    )
    keep_rates = dict(
        english_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 1 - quality_rules.RISK and keep_rates[0] < 0.2
    assert report_df.filter("base_failed AND kept").isEmpty()
