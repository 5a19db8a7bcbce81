"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate of good documents.

Each rule has a grid of cutoffs from lenient to strict, and all rules step through their grids together. A quarter of
the labelled documents is used to tune the step at which each rule stops. The rest form the holdout set: for each
stratum and step, an exact binomial bound on the false rejection rate determines whether the step is safe. Steps use
fixed-sequence testing, which needs no multiple-testing correction, and the error probability is split across strata
(Bonferroni). This is "Learn then Test" (Angelopoulos et al., 2021).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    expr,
    size,
    struct,
    to_json,
    when,
)

from strandwise.llm.text_counts import COUNT_DESCRIPTIONS, count_texts
from strandwise.llm.texts import map_texts
from strandwise.operators.distribution import broadcast_if_small, prepare_lookup
from strandwise.settings import check_probability
from strandwise.sources.workspace import scratch_table

RISK = 0.05
CONFIDENCE = 0.95
STRATA_COLUMNS = ("lang",)
NUM_STEPS = 32
TUNING_FOLDS = 4
# Documents matching this condition are rejected regardless of stratum.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Rule(NamedTuple):
    """Rejects a document whose SQL ``signal`` exceeds a cutoff between ``lenient`` and ``strict``. Nulls pass."""

    name: str
    signal: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> str:
        """SQL expression for the array of cutoffs, indexed by step. Step 0 rejects nothing."""
        cutoffs = np.geomspace(self.lenient, self.strict, NUM_STEPS)
        return (
            f"array(double('inf'), {', '.join(f'{cutoff:.4g}D' for cutoff in cutoffs)})"
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 2.0, 0.05),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.15),
    Rule("long_words", "try_divide(word_chars, n_words)", 40.0, 10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.33),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.2),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.2, 0.1),
    Rule("stutter", "try_divide(n_stutters, n_words)", 0.9, 0.15),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_DESCRIPTIONS`` columns, computed over the full ``text`` without truncation or a shuffle.

    Null or empty text gets zero for every count. Duplicate rows are preserved, and empty input produces empty output.
    Existing columns with the same names are overwritten, and all others pass through.
    """
    counts = map_texts(
        "text", count_texts, ", ".join(f"{name} long" for name in COUNT_DESCRIPTIONS)
    )
    return docs.withColumns({name: counts[name] for name in COUNT_DESCRIPTIONS})


def calibrate(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    strata: Sequence[str] = STRATA_COLUMNS,
    rules: Sequence[Rule] = RULES,
    risk: float = RISK,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum``, using all documents from :func:`measure` that have a ``quality`` label.

    With probability ``confidence``, simultaneously across strata, the cutoffs reject at most a fraction ``risk`` of
    the good documents that pass the base rules, provided the labelled ones are a random sample of them. Among the safe
    steps, the most lenient one that catches the most bad documents is chosen. Each row also includes holdout metrics:
    ``n_good`` and ``n_bad``, how many of each are ``rejected`` and ``caught``, and the ``risk_bound``.

    Strata with too few labels to certify any step are omitted, and the result is empty if either input is empty.
    Null is treated as its own stratum. Null ids and labels other than 0 and 1 are skipped, an id with both labels
    counts as good, and duplicate ids count once, using their worst signal values.
    """
    check_probability("risk", risk)
    check_probability("confidence", confidence)
    cases_df = scratch_table(
        _build_labelled_cases(metrics_df, labels_df, strata, rules)
    )
    stop_steps_df = prepare_lookup(_select_stop_steps(cases_df, len(rules), risk))
    n_strata = max(stop_steps_df.count(), 1)

    @arrow_udf("double")
    def risk_bound(rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        count_pairs = zip(rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [
                binomial_upper_bound(*pair, (1 - confidence) / n_strata)
                for pair in count_pairs
            ],
            pa.float64(),
        )

    # Rejections never decrease with the step, so filtering on the bound is the same as stopping at the first unsafe step.
    evaluated_df = _evaluate_holdout(
        cases_df.filter("holdout").join(stop_steps_df, "stratum")
    )
    safe_df = evaluated_df.withColumn(
        "risk_bound", risk_bound("rejected", "n_good")
    ).filter(col("risk_bound") <= risk)
    ranked_df = safe_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY stratum ORDER BY caught DESC, step) AS choice",
    )
    cutoffs = [
        expr(f"{rule.ladder}[least(step, stops[{i}])]").alias(rule.name)
        for i, rule in enumerate(rules)
    ]
    metric_cols = ["step", "n_good", "rejected", "risk_bound", "n_bad", "caught"]
    return scratch_table(
        ranked_df.filter("choice = 1").select(
            "stratum", struct(*cutoffs).alias("cutoffs"), *metric_cols
        )
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs_df: DataFrame,
    strata: Sequence[str] = STRATA_COLUMNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` (true if nothing failed) to the output of :func:`measure`.

    A signal equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply. Existing columns
    with the same names are overwritten, and all others pass through.
    """
    signals = struct(*[expr(rule.signal).alias(rule.name) for rule in rules]).alias(
        "signals"
    )
    signals_df = metrics_df.select(
        struct("*").alias("row"),
        _stratum_key(strata),
        signals,
        expr(BASE_FAILURE_CONDITION).alias("base"),
    )
    rule_checks = [
        when(col("signals")[rule.name] > col("cutoffs")[rule.name], rule.name)
        for rule in rules
    ]
    failed_rules = array_compact(array(*rule_checks))
    row = (
        col("row")
        .withField("base_failed", col("base"))
        .withField("failed_rules", failed_rules)
    )
    row = row.withField("kept", ~col("base") & (size(failed_rules) == 0))
    joined_df = signals_df.join(
        broadcast_if_small(cutoffs_df.select("stratum", "cutoffs")), "stratum", "left"
    )
    return joined_df.select(row.alias("row")).select("row.*")


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate at which P(X <= ``failures``) equals ``alpha``."""
    if failures >= trials:
        return 1.0
    # For rates above the observed one, the terms for smaller counts are negligible in double precision.
    min_count = max(0, failures - 10 * math.isqrt(failures) - 50)
    counts = np.arange(min_count, failures + 1)
    log_binom_coeffs = np.append(
        0, np.log((trials - counts[:-1]) / counts[1:]).cumsum()
    )
    log_binom_coeffs += (
        math.lgamma(trials + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(trials - min_count + 1)
    )
    low, high = failures / trials, 1.0
    while low < (rate := (low + high) / 2) < high:
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _stratum_key(strata: Sequence[str]) -> Column:
    """Encode the strata columns as a JSON array, giving a join key that is never null."""
    return to_json(
        array(*[col(name).cast("string") for name in strata]).cast("array<string>")
    ).alias("stratum")


def _build_labelled_cases(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    strata: Sequence[str],
    rules: Sequence[Rule],
) -> DataFrame:
    """Return the labelled documents that pass the base rules, with each rule's first rejecting step in ``falls``."""
    valid_labels_df = (
        labels_df.filter("int(quality) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(quality)) = 1 AS good"))
    )
    signals = array(*[expr(rule.signal).cast("double") for rule in rules]).alias(
        "signals"
    )
    max_signals = array(*[F.max(col("signals")[i]) for i in range(len(rules))]).alias(
        "signals"
    )
    reject_steps = [
        f"{NUM_STEPS + 1} - size(filter({rule.ladder}, it -> signals[{i}] > it))"
        for i, rule in enumerate(rules)
    ]
    return (
        metrics_df.filter(f"NOT ({BASE_FAILURE_CONDITION})")
        .select("doc_id", _stratum_key(strata), signals)
        .join(valid_labels_df, "doc_id")
        .groupBy("doc_id", "stratum", "good")
        .agg(max_signals)
        .selectExpr(
            "stratum",
            "good",
            f"crc32(binary(string(doc_id))) % {TUNING_FOLDS} != 0 AS holdout",
            f"array({', '.join(reject_steps)}) AS falls",
        )
    )


def _select_stop_steps(cases_df: DataFrame, n_rules: int, risk: float) -> DataFrame:
    """Use the tuning cases to select the step at which each rule stops in each stratum.

    Each rule advances as long as it rejects no good case. It uses its share of the risk budget only to catch bad
    cases that no rule rejects at that point.
    """
    limits_df = scratch_table(_compute_step_limits(cases_df, risk / n_rules))
    uncaught_df = cases_df.filter("NOT good AND NOT holdout").join(
        broadcast_if_small(limits_df), "stratum"
    )
    uncaught_df = uncaught_df.filter(
        "array_min(zip_with(falls, free, (fall, stop) -> fall > stop))"
    )
    required_steps_df = uncaught_df.selectExpr(
        "stratum",
        "zip_with(falls, most, (fall, stop) -> if(fall <= stop, fall, 0)) AS stops",
    )
    max_steps = array(*[F.max(col("stops")[i]) for i in range(n_rules)]).alias("stops")
    return (
        required_steps_df.union(limits_df.select("stratum", "free"))
        .groupBy("stratum")
        .agg(max_steps)
    )


def _compute_step_limits(cases_df: DataFrame, risk_per_rule: float) -> DataFrame:
    """Find each rule's last step that rejects no good tuning case (``free``) or up to ``risk_per_rule`` (``most``).

    Each rule is evaluated independently of the others.
    """
    rule_window = "PARTITION BY stratum, rule_no"
    rejection_rate = f"try_divide(sum(size) OVER ({rule_window} ORDER BY fall), sum(size) OVER ({rule_window})) AS lost"
    rate_limits = {"free": 0.0, "most": risk_per_rule}
    return (
        cases_df.selectExpr(
            "stratum",
            "good AND NOT holdout AS tunes",
            "posexplode(falls) AS (rule_no, fall)",
        )
        .groupBy("stratum", "rule_no", "fall")
        .agg(expr("count_if(tunes) AS size"))
        .selectExpr("*", rejection_rate)
        .groupBy("stratum", "rule_no")
        .agg(
            *[
                expr(f"min(if(lost > {limit}D, fall - 1, {NUM_STEPS})) AS {name}")
                for name, limit in rate_limits.items()
            ]
        )
        .groupBy("stratum")
        .agg(
            *[
                expr(
                    f"sort_array(collect_list(struct(rule_no, {name}))).{name} AS {name}"
                )
                for name in rate_limits
            ]
        )
    )


def _evaluate_holdout(holdout_df: DataFrame) -> DataFrame:
    """Count the good (``rejected``) and bad (``caught``) documents that fail any rule, per stratum and ``step``."""
    first_reject_step = "array_min(zip_with(falls, stops, (fall, stop) -> if(fall <= stop, fall, NULL))) AS fall"
    return (
        holdout_df.groupBy("stratum", "stops", expr(first_reject_step))
        .agg(expr("count_if(good) AS good"), expr("count_if(NOT good) AS bad"))
        .selectExpr("*", f"explode(sequence(1, {NUM_STEPS})) AS step")
        .groupBy("stratum", "stops", "step")
        .agg(
            expr("sum(good) AS n_good"),
            expr("sum(if(fall <= step, good, 0)) AS rejected"),
            expr("sum(bad) AS n_bad"),
            expr("sum(if(fall <= step, bad, 0)) AS caught"),
        )
    )
