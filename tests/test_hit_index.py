"""Tests for joining regions directly against hit files. All hits are synthetic."""

import json
import random
from collections import Counter
from statistics import median

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from strandwise import cli, schemas
from strandwise.operators.delivery import HitTable
from strandwise.operators.sweep import Sweep, containment_join
from strandwise.sources import ranges
from strandwise.sources.workspace import materialize
from strandwise.stores.batches import BatchStore
from strandwise.stores.hit_index import IndexedHits, hit_file_source
from tests.support import assert_same_rows, read_part_lines, collect_sorted_rows
from tests.test_files import with_max_partition_bytes, write_compressed_text

# Serialized form of each chromosome name. The entries are not in code point order.
ENCODED_CHROMS = {"chr2": "chr2", "chr10": "chr10", "a\tb%": '"a%09b%25"', "Zé": "Zé"}


def make_hit(chrom, start, width=8, motif="m"):
    return (
        chrom,
        start,
        start + width,
        f"{ENCODED_CHROMS[chrom]}\t{start}\t{start + width}\t{motif}\t3.50\t+\t\t{'A' * width}",
    )


def serialize_hits(hits, line_sep="\n"):
    return line_sep.join(line for *_, line in hits).encode()


def make_regions_df(spark, rows):
    return materialize(
        spark.createDataFrame(pa.table(list(zip(*rows)), schemas.REGION_KEY[:3]))
    )


def nested_loop_join(regions, hits):
    for chrom, start, end in regions:
        contained_hits = [
            hit for hit in hits if hit[0] == chrom and start <= hit[1] and hit[2] <= end
        ]
        yield from ((chrom, start, end, *hit) for hit in contained_hits or [[None] * 4])


HIT_FILE_LAYOUTS = {
    "sorted": ("plain", IndexedHits, lambda hits: [serialize_hits(hits, "\r\n\n")]),
    "block gzip": ("blocks", IndexedHits, lambda hits: [b"", serialize_hits(hits)]),
    "one file per motif": (
        "plain",
        IndexedHits,
        lambda hits: [serialize_hits(hits[offset::3]) for offset in range(3)],
    ),
    "ordinary gzip": ("gzip", HitTable, lambda hits: [serialize_hits(hits)]),
    "unsorted": (
        "plain",
        HitTable,
        lambda hits: [serialize_hits(random.Random(0).sample(hits, len(hits)))],
    ),
}


@pytest.mark.parametrize(
    ("codec", "method", "files"), HIT_FILE_LAYOUTS.values(), ids=HIT_FILE_LAYOUTS
)
def test_containment_join_matches_nested_loop_join_for_all_layouts(
    spark, tmp_path, monkeypatch, codec, method, files
):
    monkeypatch.setattr(ranges, "BLOCK_BYTES", 9000)
    rng = random.Random(1)
    hit_starts = {
        chrom: sorted([*rng.choices(range(9000), k=1500), *[4000] * 300])
        for chrom in ENCODED_CHROMS
    }
    hits = [
        make_hit(chrom, start, rng.randint(1, 30))
        for chrom in ENCODED_CHROMS
        for start in hit_starts[chrom]
    ]
    region_starts = [rng.randrange(-50, 9100) for _ in range(300)]
    regions = [
        (
            rng.choice([*ENCODED_CHROMS, "none"]),
            start,
            start + rng.choice([-900, 0, 5, 40, 300]),
        )
        for start in region_starts
    ]
    regions += [("chr10", 0, 10_000), *[("chr2", 4000, 4020)] * 3]
    paths = [
        write_compressed_text(tmp_path / f"{i}.bed", text, codec, 3000)
        for i, text in enumerate(files(hits))
    ]
    with with_max_partition_bytes(spark, 100_000):
        source = hit_file_source(spark, paths, f"{tmp_path}/index")
    assert isinstance(source, method)
    assert_same_rows(
        containment_join(make_regions_df(spark, regions), source),
        nested_loop_join(regions, hits),
    )


@pytest.fixture(scope="module")
def piled(spark, tmp_path_factory):
    """Return a skewed source of 150,000 sorted hits (a third at one position) and its file size in bytes."""
    data_dir = tmp_path_factory.mktemp("piled")
    text = serialize_hits(
        make_hit("chr2", start)
        for start in sorted([*range(0, 10**7, 100), *[5_000_050] * 50_000])
    )
    return hit_file_source(
        spark,
        write_compressed_text(data_dir / "hits.bed", text, "plain"),
        f"{data_dir}/index",
    ), len(text)


def test_skewed_hits_are_balanced_across_tasks_without_being_shuffled(spark, piled):
    (source, file_bytes), regions_df = piled, make_regions_df(
        spark, [("chr2", start, start + 2000) for start in range(0, 10**7, 5000)]
    )
    partition_ids = (
        containment_join(regions_df, source).select(spark_partition_id()).toArrow()[0]
    )
    row_counts = Counter(partition_ids.to_pylist()).values()
    assert (
        sum(row_counts) == 2000 * 20 + 50_000
        and len(row_counts) >= 6
        and max(row_counts) <= 3 * median(row_counts)
    )
    assert (
        Sweep.plan(regions_df, source).packs.select(F.sum(length("pack"))).first()[0]
        < file_bytes / 10
    )


def test_sparse_regions_prune_most_spans(spark, piled):
    sweep = Sweep.plan(
        make_regions_df(
            spark, [("chr2", start, start + 300) for start in range(0, 10**7, 999_000)]
        ),
        piled[0],
    )
    hit_counts_df = sweep.run(
        lambda batch: [pa.record_batch({"hits": [len(batch.hits)]})],
        schemas.struct(hits=schemas.LONG),
    )
    assert 30 < hit_counts_df.select(F.sum("hits")).first()[0] < 3000


def test_index_is_reused_until_file_changes(spark, tmp_path):
    path = write_compressed_text(tmp_path / "hits.bed", b"", "plain")
    index_dir = f"{tmp_path}/index"
    regions_df = make_regions_df(spark, [("chr2", 0, 99)])
    hit_file_source(spark, path, index_dir)
    assert collect_sorted_rows(
        containment_join(regions_df, hit_file_source(spark, path, index_dir))
    ) == [("chr2", 0, 99, *[None] * 4)]
    assert BatchStore(spark, index_dir).latest().version == 1

    write_compressed_text(
        tmp_path / "hits.bed", serialize_hits([make_hit("chr2", 5)]), "plain"
    )
    duplicated_source = hit_file_source(spark, [path, path], index_dir)
    assert (
        collect_sorted_rows(containment_join(regions_df, duplicated_source))
        == [("chr2", 0, 99, *make_hit("chr2", 5))] * 2
    )


def test_malformed_line_raises_error_with_file_path(spark, tmp_path):
    # The line is deliberately truncated.
    path = write_compressed_text(tmp_path / "hits.bed", b"chr2\t5\t9\tm\n", "plain")
    with pytest.raises(PythonException, match="while reading file:.*hits.bed"):
        hit_file_source(spark, path, f"{tmp_path}/index")


def test_annotate_command_copies_precomputed_hit_lines_verbatim(spark, tmp_path):
    hits = [make_hit("chr2", 3), make_hit("chr2", 30, motif="n"), make_hit("chr2", 95)]
    (tmp_path / "genome.fa").write_text(f">chr2\n{'ACGT' * 25}\n")
    (tmp_path / "sites.bed").write_text(
        "chr2\t20\t21\ta\t1\t+\nchr2\t38\t39\tb\t2\t+\nchr2\t90\t91\tc\t.\t-\n"
    )
    group = {"path": f"{tmp_path}/sites.bed", "upstream": 20, "dnstream": 0}
    settings = {
        "genome": {"fasta": f"{tmp_path}/genome.fa"},
        "comparisons": {"x": dict.fromkeys(schemas.GROUP_NAMES, group)},
    }
    (tmp_path / "study.json").write_text(json.dumps(settings))
    path = write_compressed_text(tmp_path / "hits.bed", serialize_hits(hits), "plain")
    cli.main(
        [
            "annotate",
            f"{tmp_path}/study.json",
            "--merge",
            "--hits",
            path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert read_part_lines(tmp_path / "out/region_hits/comparison=x/grp=control")[
        1:
    ] == [
        *[f"chr2\t0\t39\ta,b\t2.0\t+\t{line}" for *_, line in hits[:2]],
        "chr2\t90\t100\tc\t\t-\t.\t-1\t-1\t.\t-1\t.\t.\t.",
    ]
