"""A small edge-case dataset. All data, including the corrupted text, is synthetic.

One chromosome has data only around position 2**18, a boundary for every bin and tile size in use.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strandwise.sources.tables import SCHEMAS
from tests import naive

BIN_BOUNDARY = 1 << 18
SPANS = {
    "chr1": (BIN_BOUNDARY - 1500, BIN_BOUNDARY + 1500),
    "chr10": (0, 2600),
    "chr2": (0, 700),
    "Chr2 é": (40, 300),
    "": (0, 90),
}
FILES = ["a.bed", "b c.bed", "ç/d.bed", "unused.bed"]
REGION_IDS = [
    None,
    ".",
    "",
    "x",
    "x,y",
    '"quoted"',
    "é",
    "Z",
    "a\\b",
    *[f"r{index}" for index in range(30)],
]
COMPARISONS = [
    ("one", "condition", "same", "a.bed", 30, 0),
    ("one", "control", "same", "b c.bed", 30, 0),
    ("two/é 50%", "condition", "é", "ç/d.bed", 25, -3),
    ("two/é 50%", "control", "b", "b c.bed", 30, 0),
    ("007", "condition", "a", "a.bed", -2, 40),
    ("007", "control", "a again", "a.bed", 10, 10),
    ("half empty", "condition", "none", "missing.bed", 5, 5),
    ("half empty", "control", "d", "ç/d.bed", 0, 0),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    genome, motifs = _genome(rng), _make_motifs(rng)
    sequences = naive.assemble_chromosomes(genome)
    regions = [_make_region(rng) for _ in range(500)] + [
        (
            "ç/d.bed",
            "chr1",
            BIN_BOUNDARY - 140_000,
            BIN_BOUNDARY - 900,
            "long",
            1.0,
            "+",
        ),
        (
            "ç/d.bed",
            "chr1",
            BIN_BOUNDARY - 65_536 - 300,
            BIN_BOUNDARY + 200,
            "two sections",
            None,
            "+",
        ),
        (
            "b c.bed",
            "chr1",
            BIN_BOUNDARY - 70_000,
            BIN_BOUNDARY - 1200,
            "long",
            -2.5,
            "-",
        ),
        ("a.bed", "chr1", 1000, 1001, "in a gap", 0.0, "+"),
        ("a.bed", "chr2", 690, 2**63 - 1, "overflows", 0.0, "+"),
    ]
    tables = {
        "comparisons": COMPARISONS,
        "genome": genome,
        "motifs": motifs,
        "regions": regions + regions[:40] + regions[:1] * 60,
        "region_updates": _make_updates(rng),
        "stored_hits": _make_stored_hits(rng, sequences),
        "archived_region_hits": _make_archive_rows(rng),
        "fasta_lines": _make_fasta_lines(rng),
        "meme_files": _make_meme_files(motifs),
        "bed_lines": _make_bed_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def random_dna(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", [3, 2, 2, 3], k=length))


def make_motif_matrix(consensus: str, prob: float = 0.91) -> list[list[float]]:
    return [
        [prob if base == target else round((1 - prob) / 3, 6) for base in "ACGT"]
        for target in consensus
    ]


def _make_noisy_dna(rng: random.Random, length: int) -> str:
    patterns = ["TATAAAG", "GACGCGTC", "CTTTATA", "A" * 15, "N", "nnnn", "R", "-"]
    seq = ""
    while len(seq) < length:
        part = (
            rng.choice(patterns)
            if rng.random() < 0.4
            else random_dna(rng, rng.randrange(1, 60))
        )
        seq += part.lower() if rng.random() < 0.2 else part
    return seq[:length]


def _genome(rng: random.Random) -> list[tuple]:
    chunks = [("all N", 0, "N" * 50), ("tiny", 0, "ac")]
    for chrom, (span_start, span_end) in SPANS.items():
        seq = _make_noisy_dna(rng, span_end - span_start)
        start = span_start
        if chrom == "chr1":
            seq = seq[:1470] + "A" * 60 + seq[1530:]
        while start < span_end:
            near_boundary = abs(start - BIN_BOUNDARY) < 400
            length = rng.choice(
                [1, 2, 3, 7, 20] if near_boundary else [1, 2, 5, 13, 60, 350]
            )
            if near_boundary or start + length >= span_end or rng.random() > 0.05:
                chunks.append(
                    (
                        chrom,
                        start,
                        seq[start - span_start : start - span_start + length],
                    )
                )
            start += length
    return chunks


def _make_motifs(rng: random.Random) -> list[tuple]:
    degenerate_matrix = [rng.sample([0.5, 0.3, 0.2, 0.0], 4) for _ in range(21)]
    return [
        ("a.meme", 1, "TATA/box{1}", "TBP&co", 30.0, make_motif_matrix("TATAAAG")),
        ("a.meme", 2, "mirror", None, None, make_motif_matrix("GACGCGTC")),
        ("a.meme", 3, "flat", None, 20.0, [[0.25] * 4] * 6),
        ("a.meme", 4, "short", "one", 0.5, make_motif_matrix("C")),
        ("B.meme", 7, "runé", "poly/A", 1000.0, make_motif_matrix("A" * 11, 1.0)),
        ("c.meme", 1, "TATA&box{1}", "shadowed", 12.0, make_motif_matrix("CCCCCCC")),
        ("c.meme", 2, "mirror", None, None, make_motif_matrix("GACGCGTC")),
        ("c.meme", 3, "Mirror", "wide", 8.0, degenerate_matrix),
    ]


def _make_region(rng: random.Random) -> tuple:
    chrom = rng.choices([*SPANS, "chrX", "all N", "tiny"], [10, 8, 3, 1, 1, 1, 1, 1])[0]
    low, high = SPANS.get(chrom, (0, 50))
    start = rng.choice(
        [
            rng.randrange(low - 20, high + 40),
            rng.randrange(low, high) // 31 * 31,
            BIN_BOUNDARY,
        ]
    )
    length = rng.choice([1, 1, 1, 1, 0, -4, 12, 45])
    strand = rng.choices(["+", "-", ".", "*", None], [9, 9, 1, 1, 1])[0]
    score = rng.choice([None, 0.0, -1.5, round(rng.uniform(0, 9), 2)])
    return (
        rng.choice(FILES),
        chrom,
        start,
        start + length,
        rng.choice(REGION_IDS),
        score,
        strand,
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        days=rng.randrange(3), microseconds=rng.randrange(2)
    )


def _make_updates(rng: random.Random) -> list[tuple]:
    updates = []
    for update_id in rng.sample(range(-50, 1000), 120):
        _, chrom, start, end, region_id, score, strand = _make_region(rng)
        region = (
            rng.choice(["ç/d.bed", "missing.bed"]),
            chrom,
            start,
            end,
            region_id or ".",
            score,
            strand,
        )
        updates.append((update_id, _random_timestamp(rng), rng.random() < 0.3, *region))
    return updates + updates[:15]


def _make_stored_hits(rng: random.Random, sequences: dict[str, str]) -> list[tuple]:
    scans = [(scan_id, _random_timestamp(rng)) for scan_id in range(6)]
    hits = []
    for _ in range(1500):
        chrom = rng.choices([*SPANS, "chrX"], [10, 8, 3, 1, 1, 1])[0]
        low, high = SPANS.get(chrom, (0, 50))
        candidate_starts = [
            rng.randrange(low, high + 10),
            BIN_BOUNDARY + rng.randrange(-60, 60),
            9 * BIN_BOUNDARY,
        ]
        start = rng.choices(candidate_starts, [90, 9, 1])[0]
        length = rng.choices([1, 7, 8, 30, 600], [1, 40, 40, 8, 1])[0]
        strand = rng.choice("+-")
        bases = (
            sequences.get(chrom, "")[start : start + length]
            .ljust(length, "N")
            .replace("N", "A")
        )
        bases = bases if strand == "+" else naive.reverse_complement(bases)
        for motif_id in rng.choice(
            [["m1"], ["m2"], ["M2"], ["é", "twin"], ["twin", "triplet"], ["."]]
        ):
            alt_id = rng.choice([None, "alt"])
            seq = rng.choice([bases, bases.lower()])
            hit = (
                chrom,
                start,
                start + length,
                motif_id,
                rng.choice([3.3, 3.5, 4.0, 7.25]),
                strand,
                alt_id,
                seq,
            )
            hits += [
                (*hit, *scan) for scan in rng.choices(scans, k=rng.choice([1, 1, 2]))
            ]
    return hits + hits[:1] * 200


def _make_archive_rows(rng: random.Random) -> list[tuple]:
    # Probability of each motif occurring in a condition region and in a control region.
    hit_probs = {
        "up": (0.6, 0.1),
        "up too": (0.4, 0.05),
        "down": (0.1, 0.5),
        "even": (0.3, 0.3),
        "lonely": (0.2, 0),
    }
    group_sizes = {"big é": (260, 300), "007": (25, 30), "pair": (1, 1)}
    group_sizes |= {"no control": (8, 0), "no hits": (4, 4), "full": (6, 9)}
    rows = []
    for comparison, counts in group_sizes.items():
        for group_index, grp in enumerate(("condition", "control")):
            for index in range(counts[group_index]):
                chrom = f"lg{index // 2 % 11}"
                start = 701 * (index // 2)
                strand = "+-"[index % 2]
                end = start + rng.choice([30, 201, 600])
                score = rng.choice([None, *[round(rng.gauss(5, 2), 1)] * 9])
                motif_ids = [
                    name
                    for name, probs in hit_probs.items()
                    if rng.random() < probs[group_index]
                ]
                motif_ids += ["up copy"] * ("up" in motif_ids)
                if comparison == "no hits":
                    motif_ids = []
                elif comparison == "full":
                    motif_ids += ["everywhere"] + ["all conditions"] * (
                        grp == "condition" or index < 3
                    )
                region = (
                    comparison,
                    grp,
                    "sites",
                    chrom,
                    start,
                    end,
                    "a,b",
                    score,
                    strand,
                )
                if not motif_ids or rng.random() < 0.05:
                    rows.append(
                        (
                            *region,
                            ".",
                            -1,
                            -1,
                            ".",
                            -1.0,
                            ".",
                            rng.choice([".", None]),
                            ".",
                        )
                    )
                for motif_id in motif_ids * rng.choice([1, 1, 2]):
                    pos = rng.randrange(start, end - 6)
                    logpval = rng.choice([3.3, 3.5, 4.0, 5.5])
                    alt_id = rng.choice([None, "alt"]) if motif_id == "even" else None
                    rows.append(
                        (
                            *region,
                            chrom,
                            pos,
                            pos + 7,
                            motif_id,
                            logpval,
                            rng.choice("+-"),
                            alt_id,
                            "ACGTacg",
                        )
                    )
    return rows + rows[:50]


def _number_lines(rng: random.Random, path: str, lines: list[str]) -> list[tuple]:
    line_numbers = sorted(rng.sample(range(-20_000, 150_000), len(lines)))
    return [(path, line_number, line) for line_number, line in zip(line_numbers, lines)]


def _make_fasta_lines(rng: random.Random) -> list[tuple]:
    def make_record(header: str, length: int) -> list[str]:
        seq = _make_noisy_dna(rng, length)
        lines = [header]
        while seq:
            width = rng.choice([0, 1, 60, 60, 70, 2500 if length > 5000 else 80])
            lines.append(seq[:width] + rng.choice(["", "", "\r", " \t"]))
            seq = seq[width:]
        return lines

    first = [
        "ACGT before any header",
        *make_record(">chr10 the long one", 7000),
        *make_record(">", 50),
        *make_record(">empty", 0),
    ]
    first += [
        *make_record(">chr2\tround size\r", 2000),
        *make_record("> unnamed", 30),
        *make_record(">chr10", 99),
    ]
    second = [
        *make_record(">chr2 wins by file name", 1200),
        ">odd",
        "AC GT\tAé😀TATAAAG",
        " >not a header",
    ]
    third = ["GGGG", *make_record(">empty", 40), *make_record(">Chr2", 300)]
    return (
        _number_lines(rng, "b.fa", first)
        + _number_lines(rng, "B.fa", second)
        + _number_lines(rng, "c.fa", third)
    )


def _make_meme_files(motifs: list[tuple]) -> list[tuple]:
    files = {
        "empty.meme": "",
        "preamble.meme": "MEME version 4\n\nMOTIFS are not here\n",
    }
    for path, _, motif_id, alt_id, nsites, probs in motifs:
        header = f"letter-probability matrix: alength= 4 w= {len(probs)}" + (
            f" nsites={nsites}" if nsites else ""
        )
        rows = "\n".join(" \t".join(f"{p:e}" for p in row) for row in probs)
        files[path] = (
            files.get(path, "")
            + f" MOTIF {motif_id}\t{alt_id or ''}\n\n{header}\n\n{rows}\nURL none\n"
        )
    files["c.meme"] = files["c.meme"].replace("\n", "\r\n")
    files["broken.meme"] = "\n".join(
        [
            "MOTIF\nletter-probability matrix:\n1 0 0 0",
            "MOTIF no_matrix",
            "MOTIF",
            "MOTIF cut_off\nletter-probability matrix: w= 3\n1 0 0 0\n1 0 0\n1 0 0 0",
            "MOTIF too_big\nletter-probability matrix:\n1.5 0 0 0",
            "MOTIF no_sites\nletter-probability matrix: nsites= -2\n1 0 0 0",
            "MOTIF after_odds a b\nlog-odds matrix: w= 1\n9 -9 -9 -9",
            "letter-probability matrix\n.5 +.5 0. 0\n\n0 0 1 0",
        ]
    )
    return list(files.items())


def _make_bed_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        " \t",
        "\r",
        "\r\r",
        "# note",
        "track name=x",
        "browser\tx",
        "track\r",
        "tracks\t1\t2\ta\t0\t+",
    ]
    edge_cases += [
        "chr2 1 2 a 0 +",
        "\t1\t2\ta\t0\t+",
        "chr2\t1e+02\t200\ta\t0\t+",
        "chr2\t5\t4\ta\t0\t+",
        "chr2\t1\t2\ta\t0",
    ]
    edge_cases += [
        "chr2\t٣\t4\ta\t0\t+",
        f"chr2\t1\t{'9' * 19}\ta\t0\t+",
        f"chr2\t0990\t{'9' * 18}\t\t\t\r",
    ]
    scores = ["1e999", "NaN", "Infinity", " 1", "1d", "-.5E1", "5."]
    edge_cases += [f'chr2\t7\t8\t"q"\t{score}\t-\textra\t' for score in scores]
    rows = []
    for path in FILES:
        regions = [_make_region(rng)[1:] for _ in range(150)]
        lines = [
            "\t".join("." if value is None else str(value) for value in region)
            for region in regions
        ]
        rows += _number_lines(
            rng, path, rng.sample(lines + edge_cases, len(lines + edge_cases))
        )
    return rows
