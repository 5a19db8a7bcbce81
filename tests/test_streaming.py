"""Each stream is killed before one commit and after another, and must still end with the batch result."""

import random
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from strandwise import schemas
from strandwise.operators import distribution
from strandwise.operators.motifs import build_motif_catalog
from strandwise.plans import annotation_sql, backfills, backfills_sql, scanning_sql
from strandwise.sources.files import FileSystem
from strandwise.sources.tables import SCHEMAS
from strandwise.stores import zones
from strandwise.stores.batches import BatchStore
from strandwise.streaming import deliveries
from strandwise.streaming.chunks import ChunkScanner
from strandwise.streaming.deliveries import read_input_stream, run_until_caught_up
from strandwise.streaming.hits import HitCollector, LiveContingency
from strandwise.streaming.regions import RegionAnnotator, RegionEdits, RegionMerger
from tests.awkward import BIN_BOUNDARY, make_motif_matrix
from tests.support import (
    Stopped,
    assert_matches_sql,
    executed_plans,
    collect_sorted_rows,
    crash_before_commit,
)

# Each stream's input table, its static inputs, and what it must end with.
STREAMS = {
    HitCollector: ("stored_hits", [], backfills_sql.DEDUPLICATED_HITS),
    LiveContingency: (
        "stored_hits",
        ["design", "merged_sets"],
        backfills_sql.COUNTS_IN_EITHER_GROUP,
    ),
    ChunkScanner: ("genome", ["catalog", "background"], scanning_sql.FORWARD_HITS),
    RegionAnnotator: (
        "regions",
        ["design", "hits"],
        annotation_sql.UNMERGED_REGION_HITS,
    ),
    RegionMerger: ("regions", ["design"], backfills_sql.COUNTED_MERGED_REGIONS),
    RegionEdits: ("region_updates", [], annotation_sql.EDITED_REGIONS),
}


def patch_crash_after_commit():
    publish = FileSystem.publish

    def publish_and_stop(*arguments):
        publish(*arguments)
        raise Stopped

    return patch.object(FileSystem, "publish", publish_and_stop)


def append_to_inbox(spark, rows, schema, inbox):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_restarts_lose_and_double_nothing(
    spark, odd, awkward, awkward_dir, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(deliveries, "MAX_LIVE_BATCHES", 2)
    table, static_inputs, sql = STREAMS[kind]
    rows = awkward[table]
    inbox = f"{tmp_path}/inbox"
    static = [getattr(odd, name) for name in static_inputs]

    def run():
        job = kind(spark, f"{tmp_path}/store", *static)
        run_until_caught_up(
            job.writer(read_input_stream(spark, inbox, SCHEMAS[table], max_files=1))
        )
        return job

    append_to_inbox(spark, rows[0::3], SCHEMAS[table], inbox)
    with pytest.raises(StreamingQueryException), patch_crash_after_commit():
        run()
    append_to_inbox(spark, rows[1::3], SCHEMAS[table], inbox)
    with pytest.raises(StreamingQueryException), crash_before_commit():
        run()
    append_to_inbox(spark, rows[2::3], SCHEMAS[table], inbox)
    assert_matches_sql(run().rows().drop("written_at"), sql, awkward_dir)


def test_a_hit_appears_when_its_last_base_arrives(spark, tmp_path):
    word, start = "GATTACAGC", BIN_BOUNDARY - 4
    catalog = build_motif_catalog(
        spark.createDataFrame(
            [("db", 1, "m", None, 20.0, make_motif_matrix(word))], schemas.MOTIFS
        )
    )
    scanner = ChunkScanner(spark, f"{tmp_path}/store", catalog, (0.25,) * 4)
    letters = [
        ("chr1", start + offset, letter)
        for offset, letter in enumerate(word + "TTTTTTTTTT")
    ]
    middle = letters.pop(6)
    for chunks, expected in [
        (letters, []),
        ([middle], [(start, word)]),
        ([("chr1", 0, "T" * start)], [(start, word)]),
    ]:
        append_to_inbox(spark, chunks, schemas.GENOME, f"{tmp_path}/inbox")
        run_until_caught_up(
            scanner.writer(
                read_input_stream(spark, f"{tmp_path}/inbox", schemas.GENOME)
            )
        )
        assert (
            collect_sorted_rows(scanner.rows().select("motif_start", "match_sequence"))
            == expected
        )


def test_fused_regions_are_retired_without_compaction(
    spark, odd, awkward, awkward_dir, tmp_path
):
    merger = RegionMerger(spark, str(tmp_path), odd.design)
    rows = random.Random(0).sample(awkward["regions"], len(awkward["regions"]))
    for batch_id in range(4):
        merger.apply(
            spark.createDataFrame(rows[batch_id::4], schemas.REGIONS), batch_id
        )
    assert len(merger.batches.commits()) == 4
    assert_matches_sql(merger.rows(), backfills_sql.COUNTED_MERGED_REGIONS, awkward_dir)


def test_an_interrupted_backfill_goes_on_and_live_files_can_follow(
    spark, awkward, awkward_dir, tmp_path
):
    with pytest.raises(Stopped), patch.object(
        deliveries, "run_until_caught_up", side_effect=[None, Stopped]
    ):
        backfills.stream_region_updates(spark, awkward_dir, str(tmp_path))
    resumed = backfills.stream_region_updates(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, annotation_sql.EDITED_REGIONS, awkward_dir)

    edits = RegionEdits(spark, f"{tmp_path}/store")
    latest = max(update[1] for update in awkward["region_updates"])
    removals = [
        (5000 + number, latest, True, *row[:-1])
        for number, row in enumerate(resumed.collect())
    ]
    append_to_inbox(
        spark,
        removals + awkward["region_updates"],
        schemas.REGION_UPDATES,
        f"{tmp_path}/inbox",
    )
    run_until_caught_up(
        edits.writer(
            read_input_stream(spark, f"{tmp_path}/inbox", schemas.REGION_UPDATES)
        )
    )
    assert edits.rows().isEmpty()
    with pytest.raises(ValueError, match="ahead of its stream's checkpoint"):
        edits.apply(spark.createDataFrame(removals, schemas.REGION_UPDATES), batch_id=0)


@pytest.mark.parametrize(
    "kind",
    [RegionAnnotator, RegionMerger, LiveContingency],
    ids=lambda kind: kind.__name__,
)
def test_a_batch_reads_no_files_of_other_chromosomes(
    spark, odd, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(zones, "output_folder", lambda *_: f"{tmp_path}/static")
    table, static_inputs, _ = STREAMS[kind]
    job = kind(
        spark, f"{tmp_path}/store", *[getattr(odd, name) for name in static_inputs]
    )
    job.apply(odd[table], 0)

    # The files of every zone but those of chr2 are corrupted on purpose, so reading one would fail.
    [(zone,)] = spark.sql(f"SELECT {zones.zone_sql(repr('chr2'), '0')}").collect()
    others = [
        part
        for part in tmp_path.rglob("zone=*/part-*")
        if part.parent.name != f"zone={zone}"
    ]
    for part in others:
        part.write_bytes(bytes(part.stat().st_size))
    job.apply(
        odd[table].filter(
            f"{'chrom' if table == 'regions' else 'motif_chrom'} = 'chr2'"
        ),
        1,
    )
    assert others and len(job.batches.commits()) == 2


def test_only_the_files_of_nearby_zones_are_listed(spark, tmp_path):
    def in_zones(first, end):
        return spark.range(first, end).selectExpr("id", "int(id) AS zone")

    store = BatchStore(spark, str(tmp_path))
    for rows in (in_zones(0, 12), in_zones(10, 14)):
        store.commit_folder(
            lambda folder, rows=rows: zones.write_partitioned_by_zone(
                rows, f"{folder}/table=rows"
            )
        )
    cases = {
        (1, 2): [1],
        (11, 13): [11, 11, 12],
        (50, 51): [],
        (0, 0): [],
        (12, zones.NUM_ZONES): [12, 13],
    }
    for touched, expected in cases.items():
        nearby = store.read(
            "table=rows", rows.schema, folders=zones.zone_glob(in_zones(*touched))
        )
        assert sorted(row.zone for row in nearby.collect()) == expected
        assert len(nearby.inputFiles()) == len(expected)


def test_a_pile_of_arriving_hits_is_split(
    spark, odd, tmp_path, as_if_large, monkeypatch
):
    hot_keys, piles = distribution.hot_keys, []

    def watched(rows, *arguments):
        piles.append(
            (
                (hot := hot_keys(rows, *arguments)) is not None,
                "motif_start" in rows.columns,
            )
        )
        return hot

    monkeypatch.setattr(distribution, "hot_keys", watched)
    odd["stored_hits"].limit(1).selectExpr(
        "*", "explode(sequence(1, 99))"
    ).write.parquet(f"{tmp_path}/inbox")
    counts = LiveContingency(spark, f"{tmp_path}/store", odd.design, odd.merged_sets)
    run_until_caught_up(
        counts.writer(
            read_input_stream(spark, f"{tmp_path}/inbox", schemas.STORED_HITS)
        )
    )
    assert (True, True) in piles


def test_batches_are_bounded_and_copies_arrive_apart(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "BATCH_BYTES", 1)
    copies = (
        odd["stored_hits"]
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 4)) AS copy")
        .repartition(2)
        .drop("copy")
    )
    collector = HitCollector(spark, f"{tmp_path}/store")
    deliveries.backfill(copies, str(tmp_path), collector.writer, instalments=2)
    assert (
        len(collector.batches.commits())
        == len(list(Path(tmp_path, "inbox").rglob("part-*")))
        == 4
    )
    assert collector.rows().count() == 1


def test_new_and_known_meetings_are_compared_through_one_shuffle_each(
    spark, odd, awkward_dir, tmp_path
):
    counts = LiveContingency(spark, str(tmp_path), odd.design, odd.merged_sets)
    counts.apply(odd["stored_hits"].filter("motif_start % 3 < 2"), 0)
    with executed_plans() as plans:
        counts.apply(odd["stored_hits"].filter("motif_start % 3 > 0"), 1)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*region_start", "\n".join(plans)))
        == 2
    )
    assert_matches_sql(counts.rows(), backfills_sql.COUNTS_IN_EITHER_GROUP, awkward_dir)
