import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from strandwise.functions.exact_test import conditional_odds_ratios, neg_log10_pvalues
from strandwise.operators import enrichment
from strandwise.schemas import CONTINGENCY_COLUMNS
from tests import naive

INF = math.inf
cells = st.one_of(st.integers(0, 6), st.integers(0, 400))
contingency_tables = st.tuples(cells, cells, cells, cells)


def compute_test_statistics(*table):
    counts = np.array(table)[:, None]
    return neg_log10_pvalues(counts)[0], *conditional_odds_ratios(counts, 0.95)[:, 0]


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ((3, 1, 1, 3), (0.313619, 6.40832, 0.211736, 626.244)),
        ((1, 9, 11, 3), (2.55918, 0.0372091, 0.000636003, 0.425866)),
        ((10, 10, 10, 10), (0, 1, 0.243879, 4.1004)),
        ((5, 0, 2, 3), (0.778151, INF, 0.493385, INF)),
        ((2, 3, 5, 0), (0.778151, 0, 0, 2.02681)),
        ((4, 0, 6, 0), (0, 0, 0, INF)),
        ((900, 4100, 600, 5400), (33.2553, 1.97549, 1.76556, 2.21145)),
        ((4900, 100, 100, 5900), (2858.47, 2876.85, 2165.38, 3862.96)),
    ],
)
def test_statistics_match_known_values(table, expected):
    assert compute_test_statistics(*table) == pytest.approx(expected, rel=1e-5)


@settings(max_examples=300, deadline=None)
@given(st.lists(contingency_tables, min_size=1, max_size=5))
def test_pvalues_match_exact_arithmetic(batch):
    expected = [naive.neg_log10(naive.fisher_exact_pvalue(*table)) for table in batch]
    assert neg_log10_pvalues(np.array(batch).T) == pytest.approx(
        expected, rel=1e-11, abs=1e-12
    )


@settings(max_examples=300, deadline=None)
@given(contingency_tables)
def test_odds_ratio_and_confidence_bounds_satisfy_defining_equations(table):
    a, b, c, d = table
    x = np.arange(max(0, a - d), a + min(b, c) + 1)
    log_weights = np.array(
        [math.log(math.comb(a + c, k) * math.comb(b + d, a + b - k)) for k in x]
    )

    def compute_pmf(odds):
        log_terms = log_weights + x * math.log(odds)
        return np.exp(log_terms - np.logaddexp.reduce(log_terms))

    _, odds_ratio, ci_low, ci_high = compute_test_statistics(*table)
    assert (
        ci_low == 0
        if a == x[0]
        else compute_pmf(ci_low)[x >= a].sum() == pytest.approx(0.025, rel=1e-9)
    )
    assert (
        ci_high == INF
        if a == x[-1]
        else compute_pmf(ci_high)[x <= a].sum() == pytest.approx(0.025, rel=1e-9)
    )
    if x[0] < a < x[-1]:
        assert compute_pmf(odds_ratio) @ x == pytest.approx(a, rel=1e-9)
    else:
        assert odds_ratio == (0 if a == x[0] else INF)


@settings(deadline=None)
@given(st.tuples(*[st.integers(1, 10**7)] * 4))
def test_swapping_groups_preserves_pvalue_and_inverts_odds_ratio(table):
    a, b, c, d = table
    neg_log10_p, odds_ratio, ci_low, ci_high = compute_test_statistics(a, b, c, d)
    assert compute_test_statistics(c, d, a, b) == pytest.approx(
        (neg_log10_p, 1 / odds_ratio, 1 / ci_high, 1 / ci_low), rel=1e-9
    )


def test_large_counts_match_normal_approximation():
    a, b, c, d = table = 3 * 10**9, 7 * 10**9, 3 * 10**9 + 200_000, 7 * 10**9 - 200_000
    log_odds_ratio = math.log(a * d / (b * c))
    std_error = math.sqrt(sum(1 / cell for cell in table))
    neg_log10_p, *odds_ratios = compute_test_statistics(*table)
    assert neg_log10_p == pytest.approx(
        -math.log10(math.erfc(abs(log_odds_ratio) / std_error / math.sqrt(2))), rel=1e-4
    )
    assert np.log(odds_ratios) == pytest.approx(
        log_odds_ratio + 1.959964 * std_error * np.array([0, -1, 1]), rel=1e-4
    )


def test_raises_when_odds_ratio_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("strandwise.functions.exact_test.MAX_STEPS", 1)
    with pytest.raises(PythonException, match="did not converge"):
        enrichment.add_odds_ratios(
            spark.createDataFrame([(3, 5, 9, 2)], list(CONTINGENCY_COLUMNS))
        ).collect()
