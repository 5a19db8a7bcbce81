"""Streaming region annotation, incremental merging and upserts."""

from pyspark.sql import DataFrame, SparkSession

from strandwise import schemas
from strandwise.operators.distribution import get_task_count
from strandwise.operators.intervals import join_bins, explode_bins
from strandwise.operators.regions import Design, merge_regions_with_counts
from strandwise.operators.sweep import containment_join
from strandwise.schemas import GROUP_KEY, REGION_KEY
from strandwise.session import run_concurrently
from strandwise.sources.workspace import materialize
from strandwise.stores.regions import get_latest_updates, get_active_regions
from strandwise.stores.zones import (
    check_layout,
    zone_glob,
    zone_filter,
    with_zones,
    write_partitioned_by_zone,
    zone_sql,
    materialize_by_zone,
)
from strandwise.streaming.deliveries import CompactingStream, StoredStream

OVERLAP_BIN_SIZE = 1024
# Below this many regions per task, writing one file per task and group produces files that are too small.
MIN_TASK_REGIONS = 1024

# Spark's partition discovery requires every directory above the partitions to have a key=value name.
_ANNOTATED = "table=region_hits"
_ADDED = "table=added"
_RETIRED = "table=retired"
_MERGED_SCHEMA = schemas.struct(
    comparison=schemas.STRING,
    grp=schemas.STRING,
    chrom=schemas.STRING,
    region_start=schemas.LONG,
    region_end=schemas.LONG,
    region_strand=schemas.STRING,
    member_count=schemas.LONG,
    region_score=schemas.DOUBLE,
)


class RegionAnnotator(StoredStream):
    """Appends each incoming region's hits for every group that uses its file, and quarantines invalid regions.

    Hits are partitioned by zone when the stream starts, so each batch reads only the zones it overlaps.
    """

    def __init__(self, spark: SparkSession, root: str, design: Design, hits: DataFrame):
        super().__init__(spark, root)
        zoned_hits = hits.selectExpr(
            *schemas.HITS.names, f"{zone_sql('motif_chrom', 'motif_start')} AS zone"
        )
        self._design = design
        self._hits = materialize_by_zone(zoned_hits)

    def rows(self) -> DataFrame:
        # Partition values cannot be empty, so Spark reads an empty comparison name back as null.
        return (
            self.batches.read(_ANNOTATED, schemas.REGION_HITS)
            .drop("version")
            .fillna({"comparison": ""})
        )

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        def write_hits() -> None:
            extended = materialize(self._design.extended_sets(rows))
            hits = self._hits.filter(zone_filter(with_zones(extended))).drop("zone")
            region_hits = self._design.per_group(containment_join(extended, hits))
            # The join's tasks are already balanced, so large batches are written without another shuffle.
            if extended.count() < MIN_TASK_REGIONS * get_task_count(rows.sparkSession):
                region_hits = region_hits.hint("rebalance", *GROUP_KEY)
            region_hits.write.partitionBy(*GROUP_KEY).parquet(
                f"{batch_dir}/{_ANNOTATED}", compression="zstd"
            )

        rejected = self._design.rejected(rows, for_merging=False)
        run_concurrently(
            rows.sparkSession,
            write_hits,
            lambda: rejected.write.parquet(f"{batch_dir}/rejected_regions"),
        )


class RegionMerger(CompactingStream):
    """Maintains each group's merged regions, where a late-arriving site may merge regions already written.

    Each batch writes only a delta: tombstones for the stored regions it overlaps, plus their merged
    replacements. A region's member count increases with every merge, so it uniquely identifies each version.
    Regions are replicated to every zone they overlap, and each batch reads only its own zones.
    """

    def __init__(self, spark: SparkSession, root: str, design: Design):
        super().__init__(spark, root)
        check_layout(self.batches)
        self._design = design

    def rows(self) -> DataFrame:
        return self._stored(copies=f"zone = {zone_sql('chrom', 'region_start')}")

    def _stored(self, copies: str = "true", folders: str | None = None) -> DataFrame:
        commits = self.batches.commits()
        schema = schemas.struct(_MERGED_SCHEMA, zone=schemas.INT)
        added = self.batches.read(_ADDED, schema, commits, folders).filter(copies)
        deleted = self.batches.read(_RETIRED, schema, commits[1:], folders).filter(
            copies
        )
        return added.join(
            deleted, [*GROUP_KEY, *REGION_KEY, "member_count"], "left_anti"
        ).select(*_MERGED_SCHEMA.names)

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        members = self._design.extended(rows).selectExpr(
            *GROUP_KEY, *REGION_KEY, "1L AS member_count", "region_score"
        )
        if self.batches.latest():
            members = materialize(members)
            overlapping = materialize(
                _find_overlapping_regions(
                    self._stored(folders=zone_glob(with_zones(members))), members
                )
            )
            write_partitioned_by_zone(
                with_zones(overlapping), f"{batch_dir}/{_RETIRED}"
            )
            members = members.unionByName(overlapping)
        write_partitioned_by_zone(
            with_zones(merge_regions_with_counts(members)), f"{batch_dir}/{_ADDED}"
        )

    def _write_snapshot(self, batch_dir: str) -> None:
        write_partitioned_by_zone(with_zones(self.rows()), f"{batch_dir}/{_ADDED}")


def _find_overlapping_regions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored regions that overlap an incoming region of the same group and strand by at least one base."""
    track = "struct(comparison, grp, region_strand)"
    probes = incoming.selectExpr(
        "chrom", f"{track} AS track", "region_start AS low", "region_end AS high"
    ).distinct()
    binned = explode_bins(stored, "region_start", "region_end", OVERLAP_BIN_SIZE)
    join_condition = f"{track} = track AND low < region_end AND high > region_start"
    overlapping = join_bins(
        binned,
        probes,
        "low",
        "high",
        OVERLAP_BIN_SIZE,
        join_condition,
        "left_semi",
        piled=False,
    )
    return overlapping.selectExpr(*stored.columns).distinct()


class RegionEdits(CompactingStream):
    """Keeps the latest update per region. Deletes are retained as tombstones so older updates cannot undo them."""

    def rows(self) -> DataFrame:
        return get_active_regions(self._winners())

    def _winners(self) -> DataFrame:
        return get_latest_updates(self.batches.read("updates", schemas.REGION_UPDATES))

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        get_latest_updates(rows).write.parquet(f"{batch_dir}/updates")

    def _write_snapshot(self, batch_dir: str) -> None:
        self._winners().write.parquet(f"{batch_dir}/updates")
