"""Tests for repeat masking and dinucleotide shuffling against naive reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from strandwise.operators.repeats import find_repeats
from strandwise.operators.shuffling import shuffle_dinucleotides
from strandwise.plans import comparison, scanning
from strandwise.sources.tables import load
from tests import naive
from tests.awkward import BIN_BOUNDARY, random_dna, write_tables
from tests.support import read_part_lines, collect_sorted_rows


def find_repeats_naive(sequences):
    for chrom, seq in sequences.items():
        periods = {}
        for period in range(6, 0, -1):
            size = max(12, 3 * period)
            for window in re.finditer(f"(?=([ACGT]{{{size}}}))", seq):
                if window[1][period:] == window[1][:-period]:
                    periods |= dict.fromkeys(
                        range(window.start(), window.start() + size), period
                    )
        starts, ends = (
            sorted(pos for pos in periods if pos + step not in periods)
            for step in (-1, 1)
        )
        yield from (
            (chrom, a, b + 1, min(map(periods.get, range(a, b + 1))))
            for a, b in zip(starts, ends)
        )


def test_repeats_are_found_and_masked_across_chunk_boundaries(spark, awkward, tmp_path):
    rng = random.Random(3)
    repeats = [
        (random_dna(rng, rng.randint(1, 7)) * 30)[
            : rng.choice([11, 12, 14, 15, 17, 18, 25])
        ]
        for _ in range(400)
    ]
    sequence = (
        "".join(repeat + rng.choice(["", "", "N", "ac"]) for repeat in repeats)
        + "cAg" * 30_000
    )
    boundaries = sorted({0, len(sequence), *rng.sample(range(7000), 1500), 50_000})
    chunks = [
        ("made up", BIN_BOUNDARY - 3000 + a, sequence[a:b])
        for a, b in pairwise(boundaries)
        if rng.random() > 0.01 or b > 7000
    ]
    chunks += awkward["genome"]

    masks = collect_sorted_rows(
        scanning.mask_simple_repeats(
            spark, write_tables(tmp_path, {"genome": chunks}), f"{tmp_path}/out"
        )
    )
    assert masks == collect_sorted_rows(
        find_repeats_naive(naive.assemble_chromosomes(chunks))
    ) and {row[3] for row in masks} == set(range(1, 7))
    assert read_part_lines(tmp_path / "out/repeats.bed")[-1] == "\t".join(
        map(str, masks[-1])
    )

    def index_bases(rows):
        return {
            (chrom, pos): base
            for chrom, start, seq in rows
            for pos, base in enumerate(seq, start)
        }

    masked = load(spark, f"{tmp_path}/out", "genome")
    assert index_bases(collect_sorted_rows(masked)) == index_bases(
        chunks
    ) | index_bases((c, a, "N" * (b - a)) for c, a, b, _ in masks)
    assert find_repeats(masked).isEmpty()


@pytest.mark.parametrize("word", [b"A", b"AAAA", b"ACAGACCA", b"ACCGATAG", b"TATCTATC"])
def test_shuffle_is_uniform_over_dinucleotide_preserving_permutations(word):
    candidates = {word[:1] + bytes(suffix) for suffix in permutations(word[1:])}
    valid_shuffles = {
        candidate
        for candidate in candidates
        if Counter(pairwise(candidate)) == Counter(pairwise(word))
    }
    rng = np.random.default_rng(0)
    expected_count = 400
    counts = Counter(
        shuffle_dinucleotides(word, rng)
        for _ in range(expected_count * len(valid_shuffles))
    )
    assert counts.keys() == valid_shuffles and all(
        abs(count - expected_count) < 4 * math.sqrt(expected_count)
        for count in counts.values()
    )
