"""Tests comparing the executor-side NumPy helpers with naive loop implementations."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwise.functions import letters as letters_module
from strandwise.functions.letters import EncodedSequences, iter_encoded_batches
from strandwise.functions.matching import SequenceWindows, tail_probabilities

sequences = st.lists(
    st.one_of(
        st.text("ACGT", min_size=1, max_size=70),
        st.text("ACGTacgtN-", min_size=1, max_size=20),
    ),
    min_size=1,
    max_size=5,
)


def matrices(max_width):
    row = st.lists(st.integers(0, 100), min_size=4, max_size=4)
    return st.lists(row, min_size=1, max_size=max_width).map(
        lambda rows: np.array(rows, np.int32)
    )


def windows(seqs, scores):
    for row, seq in enumerate(seqs):
        for offset in range(len(seq) - len(scores) + 1):
            kmer = seq[offset : offset + len(scores)].upper()
            if set(kmer) <= set("ACGT"):
                yield row, offset, sum(
                    scores[pos, "ACGT".index(base)] for pos, base in enumerate(kmer)
                )


@settings(deadline=None)
@given(matrices(5))
def test_tail_probabilities_match_enumeration(scores):
    background = (0.3, 0.2, 0.2, 0.3)
    outcomes = [
        (
            sum(row[base] for row, base in zip(scores, kmer)),
            math.prod(background[base] for base in kmer),
        )
        for kmer in itertools.product(range(4), repeat=len(scores))
    ]
    expected = {
        total: sum(prob for score, prob in outcomes if score >= total)
        for total in dict(outcomes)
    }
    tails = tail_probabilities(scores, background)
    assert {
        total: tails[total] for total in np.flatnonzero(~np.isnan(tails))
    } == pytest.approx(expected)


def test_wide_motif_pvalues_do_not_underflow_to_zero():
    tails = tail_probabilities(np.tile([3, 0, 0, 0], (700, 1)), (0.25,) * 4)
    assert tails[0] == 1 and tails[-1] > 0 and np.count_nonzero(~np.isnan(tails)) == 701


@settings(max_examples=300, deadline=None)
@given(sequences, matrices(25), st.floats(0, 1))
def test_search_finds_all_windows_meeting_threshold(seqs, scores, threshold_fraction):
    threshold = int(threshold_fraction * scores.max(axis=1).sum())
    encoded = EncodedSequences(pa.array(seqs))
    starts, totals = SequenceWindows(encoded, len(scores)).reaching(scores, threshold)
    expected = [window for window in windows(seqs, scores) if window[2] >= threshold]
    assert list(zip(*encoded.locate(starts), totals)) == expected


@settings(max_examples=200, deadline=None)
@given(sequences, matrices(15))
def test_best_window_breaks_ties_by_lowest_offset(seqs, scores):
    encoded = EncodedSequences(pa.array(seqs))
    starts, totals = SequenceWindows(encoded, len(scores)).best(scores)
    by_row = itertools.groupby(windows(seqs, scores), key=lambda window: window[0])
    assert list(zip(*encoded.locate(starts), totals)) == [
        max(group, key=lambda w: w[2]) for _, group in by_row
    ]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string(), pa.binary()])
def test_encoded_batches_cover_sliced_input_batch(monkeypatch, kind):
    monkeypatch.setattr(letters_module, "SLAB_LETTERS", 5)
    batch = pa.record_batch(
        {"seq": pa.array(["TTT", "ACGTACG", "g", "t", "CCCCC", "A"], kind)}
    ).slice(1)
    seqs = [
        encoded.text(np.array([0]), len(encoded.codes))[0].as_py()
        for _, encoded in iter_encoded_batches([batch])
    ]
    assert len(seqs) > 1 and "".join(seqs) == "ACGTACGGTCCCCCA"
