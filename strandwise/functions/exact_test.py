"""Vectorized Fisher's exact test and conditional odds ratios for 2x2 contingency tables.

Each table is a column of a ``4 x n`` array of cells ``a, b, c, d``. Probabilities are computed in log
space, and sums are truncated to the few standard deviations that matter at double precision, so the
cost grows with the square root of the region count, even for a billion regions.
"""

import math
from collections.abc import Iterator

import numpy as np

MAX_STEPS = 200
# Relative tolerance within which a table's probability counts as tied with the observed table's.
TIE_TOLERANCE = 1e-7
BLOCK_CELLS = 1 << 18

# Change in each cell when cell a increases by one and the margins stay fixed.
_SHIFT = np.array([1.0, -1.0, -1.0, 1.0])[:, None]
_STIRLING_REMAINDER_TABLE = np.array(
    [0.0] + [math.lgamma(n + 1) - n * math.log(n) + n for n in range(1, 64)]
)


def neg_log10_pvalues(tables: np.ndarray) -> np.ndarray:
    """Return ``-log10`` of each table's two-sided p-value. The result is finite even for tiny p-values."""
    a, b, c, d = tables = np.asarray(tables, float)
    a, b, c, d = tables = np.where(a * d >= b * c, tables, _swap_columns(tables))
    log_threshold = _log_probability(tables) + math.log1p(TIE_TOLERANCE)

    # Cell a is now at or above the mode. Binary search for the first table below the mode that is at least as extreme.
    mode = np.floor((a + b + 1) * (a + c + 1) / (a + b + c + d + 2))
    max_shift = np.minimum(a, d)
    low = np.maximum(a - mode - 1, 0)
    high = max_shift + 1
    while (active := high - low > 1).any():
        mid = np.floor((low + high) / 2)
        is_extreme = active & (_log_probability(tables - _SHIFT * mid) <= log_threshold)
        low = np.where(is_extreme, low, mid)
        high = np.where(is_extreme, mid, high)

    opposite_tables = _swap_columns(tables - _SHIFT * np.minimum(high, max_shift))
    log_lower_tail = np.where(
        high <= max_shift, _log_upper_tail(opposite_tables), -np.inf
    )
    return np.maximum(
        -np.logaddexp(_log_upper_tail(tables), log_lower_tail), 0.0
    ) / math.log(10)


def conditional_odds_ratios(tables: np.ndarray, confidence: float) -> np.ndarray:
    """Return a ``3 x n`` array of conditional maximum-likelihood odds ratios and their exact confidence bounds."""
    a, b, c, d = tables = np.asarray(tables, float)
    at_min = np.minimum(a, d) == 0
    at_max = np.minimum(b, c) == 0
    log_odds = np.stack(
        [
            np.where(at_min, -np.inf, np.inf),
            np.full_like(a, -np.inf),
            np.full_like(a, np.inf),
        ]
    )
    tail_prob = (1 - confidence) / 2
    interior = ~at_min & ~at_max
    log_odds[0, interior] = _solve_log_odds(tables[:, interior], None)
    log_odds[1, ~at_min] = _solve_log_odds(tables[:, ~at_min], tail_prob)
    log_odds[2, ~at_max] = -_solve_log_odds(
        _swap_columns(tables[:, ~at_max]), tail_prob
    )
    return np.exp(log_odds)


def _swap_columns(tables: np.ndarray) -> np.ndarray:
    return tables[[1, 0, 3, 2]]


def _stirling_remainder(n: np.ndarray) -> np.ndarray:
    """Compute ``log n! - (n log n - n)``."""
    clamped = np.maximum(n, len(_STIRLING_REMAINDER_TABLE))
    series = (
        np.log(2 * np.pi * clamped) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / clamped**2) / clamped**2) / clamped
    )
    return np.where(
        n < clamped,
        _STIRLING_REMAINDER_TABLE.take(n.astype(np.int64), mode="clip"),
        series,
    )


def _log_probability(tables: np.ndarray) -> np.ndarray:
    """Compute the hypergeometric log-probability, avoiding catastrophic cancellation (Loader 2000)."""
    a, b, c, d = tables
    total = tables.sum(axis=0)
    margins = np.stack([a + b, c + d, a + c, b + d])
    expected = margins[[0, 0, 1, 1]] * margins[[2, 3, 2, 3]] / np.maximum(total, 1)
    residuals = tables - expected
    log_ratios = np.log1p(
        np.divide(residuals, expected, out=np.zeros_like(residuals), where=tables > 0)
    )
    terms = (
        _stirling_remainder(margins)
        - _stirling_remainder(tables)
        - (tables * log_ratios - residuals)
    )
    return terms.sum(axis=0) - _stirling_remainder(total)


def _iter_table_blocks(tables: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Group tables by the number of terms to sum, and yield ``(indices, span)`` blocks of bounded size."""
    std_dev = (1 / (tables + 1)).sum(axis=0) ** -0.5
    spans = 2 ** np.ceil(np.log2(14 * std_dev + 40)).astype(int)
    for span in np.unique(spans):
        indices = np.flatnonzero(spans == span)
        block_size = max(1, BLOCK_CELLS // span)
        for start in range(0, len(indices), block_size):
            yield indices[start : start + block_size], span


def _pmf_ratios(tables: np.ndarray, span: int) -> np.ndarray:
    """Compute ``P(a + k + 1) / P(a + k)`` for each table and each k below ``span``."""
    (a, b, c, d), k = tables[:, :, None], np.arange(span)
    return np.maximum(b - k, 0) * np.maximum(c - k, 0) / ((a + k + 1) * (d + k + 1))


def _log_upper_tail(tables: np.ndarray) -> np.ndarray:
    """Compute ``log P(x >= a)`` for tables at or above their mode."""
    log_probs = _log_probability(tables)
    for indices, span in _iter_table_blocks(tables):
        log_probs[indices] += np.log1p(
            np.cumprod(_pmf_ratios(tables[:, indices], span), axis=1).sum(axis=1)
        )
    return log_probs


def _solve_log_odds(tables: np.ndarray, tail_prob: float | None) -> np.ndarray:
    """Solve for the log odds ratio where ``P(x >= a) = tail_prob``, or ``E[x] = a`` if ``tail_prob`` is None."""
    solutions = (_SHIFT * np.log(tables + 0.5)).sum(axis=0)
    for indices, span in _iter_table_blocks(tables):
        block = tables[:, indices]
        log_odds = solutions[indices]
        up_ratios = _pmf_ratios(block, span)
        down_ratios = _pmf_ratios(_swap_columns(block), span)
        distance = np.arange(1.0, span + 1)
        max_step = np.sqrt((1 / (block + 1)).sum(axis=0))
        for _ in range(MAX_STEPS):
            odds = np.exp(log_odds)[:, None]
            above = np.cumprod(up_ratios * odds, axis=1)
            below = np.cumprod(down_ratios / odds, axis=1)
            upper_mass = 1 + above.sum(axis=1)
            total_mass = upper_mass + below.sum(axis=1)
            mean = ((above - below) * distance).sum(axis=1) / total_mass
            if tail_prob is None:
                error = mean
                slope = ((above + below) * distance**2).sum(
                    axis=1
                ) / total_mass - mean**2
            else:
                error = np.log(upper_mass / total_mass / tail_prob)
                slope = (above * distance).sum(axis=1) / upper_mass - mean
            step = np.clip(error / slope, -max_step, max_step)
            log_odds -= step
            if np.abs(step).max() < 1e-11:
                break
        else:
            raise ArithmeticError("an odds ratio did not converge")
        solutions[indices] = log_odds
    return solutions
