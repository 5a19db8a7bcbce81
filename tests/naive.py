"""Brute-force reference implementations of the core computations, in pure Python."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

BASES = "ACGT"


def reverse_complement(sequence: str) -> str:
    return sequence[::-1].translate(str.maketrans("ACGT", "TGCA"))


def assemble_chromosomes(chunks) -> dict[str, str]:
    """Assemble chunks into upper-case chromosome sequences, using N for gaps and non-ACGT characters."""
    sequences = defaultdict(str)
    for chrom, start, seq in sorted(chunks):
        normalized = "".join(base if base in BASES else "N" for base in seq.upper())
        sequences[chrom] = sequences[chrom].ljust(start, "N") + normalized
    return dict(sequences)


def background(sequences: dict[str, str]) -> list[float]:
    counts = [
        sum(sequence.count(base) for sequence in sequences.values()) for base in BASES
    ]
    return [
        ((count + complement_count) / 2 + 0.025) / (sum(counts) + 0.1)
        for count, complement_count in zip(counts, counts[::-1])
    ]


class ScoreMatrix:
    """A motif's integer score matrix and the p-value of each total score."""

    def __init__(self, probs, nsites, frequencies):
        n = nsites or 20
        log_odds = [
            [
                math.log2((p * n + 0.1 * f) / (n + 0.1) / f)
                for p, f in zip(row, frequencies)
            ]
            for row in probs
        ]
        offset, max_log_odds = math.floor(min(map(min, log_odds))), max(
            map(max, log_odds)
        )
        offset -= offset == max_log_odds
        scale = math.floor(100 / (max_log_odds - offset))
        self.width = len(probs)
        self.scores = [
            {b: math.floor((x - offset) * scale + 0.5) for b, x in zip(BASES, row)}
            for row in log_odds
        ]
        pmf = {0: 1.0}
        for row in self.scores:
            pmf, previous_pmf = Counter(), pmf
            for score, probability in previous_pmf.items():
                for base, frequency in zip(BASES, frequencies):
                    pmf[score + row[base]] += probability * frequency
        self.pvalues, tail = {}, 0.0
        for score in sorted(pmf, reverse=True):
            tail += pmf[score]
            self.pvalues[score] = min(tail, 1.0)

    def windows(self, sequence: str):
        """Yield ``(start, score, kmer)`` for every window that contains no N."""
        start = 0
        for segment in sequence.split("N"):
            for offset in range(len(segment) - self.width + 1):
                kmer = segment[offset : offset + self.width]
                yield start + offset, sum(
                    row[base] for row, base in zip(self.scores, kmer)
                ), kmer
            start += len(segment) + 1

    def hits(self, sequences: dict[str, str], threshold: float, strands: str):
        """Yield ``(chrom, start, end, strand, pvalue, kmer)`` for every hit."""
        for chrom, sequence in sequences.items():
            for strand in strands:
                for offset, score, kmer in self.windows(
                    sequence if strand == "+" else reverse_complement(sequence)
                ):
                    if self.pvalues[score] <= threshold:
                        start = (
                            offset
                            if strand == "+"
                            else len(sequence) - offset - self.width
                        )
                        yield chrom, start, start + self.width, strand, self.pvalues[
                            score
                        ], kmer


def fisher_exact_pvalue(a: int, b: int, c: int, d: int) -> Fraction:
    """Return the two-sided p-value of Fisher's exact test, using exact arithmetic."""
    weights = [
        math.comb(a + c, x) * math.comb(b + d, a + b - x) for x in range(a + b + 1)
    ]
    return Fraction(
        sum(weight for weight in weights if weight * 10**7 <= weights[a] * (10**7 + 1)),
        sum(weights),
    )


def neg_log10(value: Fraction) -> float:
    return math.log10(value.denominator) - math.log10(value.numerator)


def benjamini_hochberg(pvalues: list) -> list:
    ranked = list(enumerate(sorted(pvalues), 1))
    return [
        min(other * len(ranked) / rank for rank, other in ranked if other >= p)
        for p in pvalues
    ]


def build_motif_profiles(
    archive_rows, motif_key=lambda row: row.motif_id
) -> dict[tuple, set]:
    """Map each ``(comparison, grp, chrom, start, end, strand)`` region to its set of motifs."""
    profiles = defaultdict(set)
    for row in archive_rows:
        region_motifs = profiles[
            row.comparison,
            row.grp,
            row.chrom,
            row.region_start,
            row.region_end,
            row.region_strand,
        ]
        if row.motif_id is not None:
            region_motifs.add(motif_key(row))
    return dict(profiles)
