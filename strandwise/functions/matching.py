"""Matching integer score matrices against the letters that a task holds."""

from collections.abc import Iterator
from functools import cached_property, reduce
from operator import iadd

import numpy as np

from strandwise.functions.letters import EncodedSequences, compute_kmer_scores
from strandwise.functions.positions import expand_ranges

SEED_LENGTH = 8
STEP_LENGTH = 6
# A motif whose seeds cover more of the positions than this is cheaper to score everywhere.
MAX_SEEDED_FRACTION = 0.15
# The tables of a stack of matrices, and the totals that are added up at a time, stay in the CPU cache.
STACK_MOTIFS = 96
STACK_KMER_LENGTH = 5
STACK_TOTALS = 1 << 15
RUN_BITS = 5
RUN_WINDOWS = 1 << RUN_BITS


def tail_probabilities(scores: np.ndarray, background: tuple[float, ...]) -> np.ndarray:
    """For each total, the chance that a random word scores at least that; NaN if no word has it.

    The distribution of totals is built one position at a time (Staden 1989).
    """
    size = scores.max(axis=1).sum() + 1
    mass = np.zeros(size)
    reached = np.zeros(size, bool)
    mass[0], reached[0] = 1.0, True
    for row in scores:
        next_mass = np.zeros(size)
        next_reached = np.zeros(size, bool)
        for score, frequency in zip(row, background):
            next_mass[score:] += frequency * mass[: size - score]
            next_reached[score:] |= reached[: size - score]
        mass, reached = next_mass, next_reached
    tail = np.clip(np.cumsum(mass[::-1])[::-1], np.nextafter(0, 1), 1.0)
    tail[reached.argmax()] = 1.0
    return np.where(reached, tail, np.nan)


class SequenceWindows:
    """All windows of some letters, with the lookups that every motif of up to ``max_width`` shares."""

    def __init__(self, letters: EncodedSequences, max_width: int):
        self.letters = letters
        self.size = len(letters.codes)
        self.steps = letters.words(STEP_LENGTH, padding=max_width)

    def reaching(
        self, scores: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The starts and totals of all windows that score at least ``threshold``.

        Positions are indexed by the eight letters that start there, and a motif visits only the words
        from which it can still reach the threshold, typically under one position in a hundred
        (lookahead filtering; Pizzi, Rastas and Ukkonen 2011). Nothing is missed.
        """
        width, best = len(scores), scores.max(axis=1)
        losses = best[:, None] - scores
        anchor = int(
            np.convolve(
                losses.sum(axis=1), np.ones(min(SEED_LENGTH, width)), "valid"
            ).argmax()
        )
        seeds = np.flatnonzero(
            compute_kmer_scores(losses[anchor:], SEED_LENGTH)
            <= int(best.sum() - threshold)
        )

        if len(seeds) > MAX_SEEDED_FRACTION * 4**SEED_LENGTH:
            starts = np.flatnonzero(
                self._add_scores(scores, np.zeros(self.size, scores.dtype))
                >= int(threshold)
            )
        else:
            starts = self._occurrences(seeds) - anchor
        totals = sum(
            table.take(self.steps.take(starts + offset, mode="clip"))
            for offset, table in _tables(scores)
        )
        kept = np.flatnonzero(totals >= threshold)
        kept = kept[
            (starts[kept] >= 0)
            & (self.letters.room.take(starts[kept], mode="clip") >= width)
        ]
        kept = kept[np.argsort(starts[kept])]
        return starts[kept], totals[kept]

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and total of the first best window, for each row that has a window."""
        # A window's key is its total, followed by digits that count down along its row.
        offsets = self.letters.offsets
        radix = int(np.diff(self.letters.offsets).max()) + 1
        kind = (
            np.int32
            if (int(scores.max(axis=1).sum()) + 2) * radix < 2**31
            else np.int64
        )
        keys = self._add_scores(
            scores.astype(kind) * radix, self._countdown.astype(kind)
        )
        keys *= self.letters.room >= len(scores)
        tops = np.maximum.reduceat(keys, offsets[:-1])
        totals, to_go = np.divmod(tops[tops > 0], radix)
        return offsets[1:][tops > 0] - to_go, totals.astype(np.int32)

    def _add_scores(self, scores: np.ndarray, totals: np.ndarray) -> np.ndarray:
        for offset, table in _tables(scores):
            totals += table.take(
                self._step_indices[offset : offset + self.size], mode="wrap"
            )
        return totals

    def _occurrences(self, seeds: np.ndarray) -> np.ndarray:
        positions, counts, ends = self._seed_index
        counts = counts[seeds]
        return positions[
            np.repeat(ends[seeds] - np.cumsum(counts), counts) + np.arange(counts.sum())
        ]

    @cached_property
    def _seed_index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = self.letters.words(SEED_LENGTH)
        counts = np.bincount(words, minlength=4**SEED_LENGTH)
        return np.argsort(words, kind="stable"), counts, np.cumsum(counts)

    @cached_property
    def _step_indices(self) -> np.ndarray:
        return self.steps.astype(np.intp)

    @cached_property
    def _countdown(self) -> np.ndarray:
        offsets = self.letters.offsets
        return (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(self.size)).astype(
            np.int32
        )


class MatrixStack:
    """Matrices of one width, side by side, so that one lookup of a word scores it against all of them."""

    def __init__(self, matrices: list[np.ndarray]):
        self.width = len(matrices[0])
        self.size = len(matrices)
        self._kind = np.min_scalar_type(
            (max(int(it.max(axis=1).sum()) for it in matrices) + 1) << RUN_BITS
        )
        self._tables = {}
        for offset in range(0, self.width, STACK_KMER_LENGTH):
            table = np.column_stack(
                [
                    compute_kmer_scores(scores[offset:], STACK_KMER_LENGTH)
                    for scores in matrices
                ]
            )
            self._tables[offset] = table.astype(self._kind) << RUN_BITS

    def best(
        self, letters: EncodedSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each matrix in turn: the rows that have a window, and the start and total of their first best one."""
        starts = np.flatnonzero(letters.room >= self.width)
        bounds = np.searchsorted(starts, letters.offsets)
        row, run_no = expand_ranges(
            np.zeros_like(bounds[1:]), -(-np.diff(bounds) // RUN_WINDOWS)
        )
        firsts = bounds[row] + run_no * RUN_WINDOWS
        heads = np.flatnonzero(run_no == 0)
        # A row's last run is filled up with its last window.
        runs = starts[
            np.minimum(firsts + np.arange(RUN_WINDOWS)[:, None], bounds[row + 1] - 1)
        ]
        rows, to_go = row[heads], len(starts) - firsts
        for tops in self._best_of_runs(
            letters.words(STACK_KMER_LENGTH, padding=self.width), runs
        ):
            keys = ((tops >> RUN_BITS).astype(np.int64) << 32) + (
                to_go + (tops & (RUN_WINDOWS - 1))
            )
            keys = np.maximum.reduceat(keys, heads)
            yield rows, starts[
                len(starts) + RUN_WINDOWS - 1 - (keys & 0xFFFFFFFF)
            ], keys >> 32

    def _best_of_runs(self, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Per matrix and column of window starts: the top total, followed by bits that count down the column."""
        tops = np.empty((self.size, runs.shape[1]), self._kind)
        step = max(STACK_TOTALS // self.size, 1)
        lookups = [
            (table, words[offset:].take(runs)) for offset, table in self._tables.items()
        ]
        for first in range(0, runs.shape[1], step):
            some = slice(first, first + step)
            best = np.zeros(tops[:, some].shape[::-1], self._kind)
            for place in range(RUN_WINDOWS):
                keys = reduce(
                    iadd,
                    (
                        table.take(codes[place, some], axis=0)
                        for table, codes in lookups
                    ),
                )
                keys += RUN_WINDOWS - 1 - place
                np.maximum(best, keys, out=best)
            tops[:, some] = best.T
        return tops


def _tables(scores: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (offset, compute_kmer_scores(scores[offset:], STEP_LENGTH))
        for offset in range(0, len(scores), STEP_LENGTH)
    ]
