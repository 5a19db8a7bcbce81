"""Streaming hit deduplication and incremental contingency counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from strandwise import schemas
from strandwise.operators.containment import join_contained_hits
from strandwise.operators.distribution import prepare_lookup
from strandwise.operators.hits import aggregate_by_hit
from strandwise.operators.regions import Design
from strandwise.schemas import (
    CONTINGENCY_COLUMNS,
    HIT_KEY,
    INT,
    LONG,
    MOTIF,
    REGION_SET_KEY,
    GROUP_NAMES,
    STRING,
)
from strandwise.stores.zones import (
    check_layout,
    zone_glob,
    zone_filter,
    with_zones,
    write_partitioned_by_zone,
    zone_sql,
    materialize_by_zone,
)
from strandwise.streaming.deliveries import CompactingStream

_REGION_SET_MOTIF_SCHEMA = schemas.struct(
    region_set=LONG, motif_id=STRING, motif_alt_id=STRING
)
_OVERLAPS_SCHEMA = schemas.struct(
    _REGION_SET_MOTIF_SCHEMA,
    chrom=STRING,
    region_start=LONG,
    region_strand=STRING,
    zone=INT,
)
_COUNTS_SCHEMA = schemas.struct(_REGION_SET_MOTIF_SCHEMA, count=LONG)


def get_earliest_hits(hits: DataFrame) -> DataFrame:
    """Return the earliest record for each hit, breaking ties by lowest scan id, then by the remaining columns."""
    sort_key = (
        "struct(written_at, scan_id, motif_logpval, motif_alt_id, match_sequence)"
    )
    columns = [
        name if name in HIT_KEY else f"report.{name}"
        for name in schemas.STORED_HITS.names
    ]

    def select_earliest(df: DataFrame) -> DataFrame:
        by_hit = df.groupBy(
            "stretch",
            "motif_start",
            "motif_end",
            "motif_chrom",
            "motif_id",
            "motif_strand",
        )
        return by_hit.agg(expr(f"min({sort_key}) AS report")).selectExpr(
            "stretch", *columns
        )

    return aggregate_by_hit(hits.select(*schemas.STORED_HITS.names), select_earliest)


class HitCollector(CompactingStream):
    """Deduplicates hits, keeping the earliest record of each regardless of how late it arrives.

    Writes never read the store and need no streaming state: the minimum of the per-batch minimums is
    the global minimum, so deduplication across batches happens on read or during compaction.
    """

    def rows(self) -> DataFrame:
        commits = self.batches.commits()
        stored_hits = self.batches.read("hits", schemas.STORED_HITS, commits).drop(
            "version"
        )
        return get_earliest_hits(stored_hits) if len(commits) > 1 else stored_hits

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        get_earliest_hits(rows).write.parquet(f"{batch_dir}/hits", compression="zstd")

    def _write_snapshot(self, batch_dir: str) -> None:
        self.rows().write.parquet(f"{batch_dir}/hits", compression="zstd")


class LiveContingency(CompactingStream):
    """Incrementally counts the regions with and without each motif for every comparison.

    The store has one row per region-motif overlap. Its size is bounded by the static regions rather than
    the stream, so late hits are never dropped. Each batch reads only the regions and overlaps in its own
    zones, then appends the new overlaps and their counts.
    """

    def __init__(
        self, spark: SparkSession, root: str, design: Design, merged_sets: DataFrame
    ):
        super().__init__(spark, root)
        check_layout(self.batches)
        self._design = design
        self._regions = materialize_by_zone(with_zones(merged_sets))
        total_aggs = [
            expr(f"sum(if(grp = '{grp}', count, 0)) AS {grp}_regions")
            for grp in GROUP_NAMES
        ]
        region_counts = design.per_group(merged_sets.groupBy(*REGION_SET_KEY).count())
        self._totals = prepare_lookup(
            region_counts.groupBy("comparison").agg(*total_aggs)
        )

    def rows(self) -> DataFrame:
        with_motif_aggs = [
            expr(f"sum(if(grp = '{grp}', count, 0)) AS {grp}_withmotif")
            for grp in GROUP_NAMES
        ]
        return (
            self._design.per_group(self.batches.read("counts", _COUNTS_SCHEMA))
            .groupBy("comparison", *MOTIF)
            .agg(*with_motif_aggs)
            .join(self._totals, "comparison")
            .withColumns(
                {
                    f"{grp}_nomotif": expr(f"{grp}_regions - {grp}_withmotif")
                    for grp in GROUP_NAMES
                }
            )
            .select("comparison", *MOTIF, *CONTINGENCY_COLUMNS)
        )

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        regions = self._regions.filter(
            zone_filter(
                rows.selectExpr(f"{zone_sql('motif_chrom', 'motif_start')} AS zone")
            )
        )
        regions = regions.withColumn("zone", expr(zone_sql("chrom", "region_start")))
        self._record(
            _find_new_overlaps(
                join_contained_hits(regions, rows), self._meetings(zone_glob(regions))
            ),
            batch_dir,
        )

    def _write_snapshot(self, batch_dir: str) -> None:
        self._record(self._meetings(), batch_dir)

    def _meetings(self, partition_glob: str | None = None) -> DataFrame:
        return self.batches.read(
            "table=met", _OVERLAPS_SCHEMA, folders=partition_glob
        ).drop("version")

    def _record(self, overlaps: DataFrame, batch_dir: str) -> None:
        written_overlaps = write_partitioned_by_zone(overlaps, f"{batch_dir}/table=met")
        written_overlaps.groupBy(*REGION_SET_KEY, *MOTIF).count().write.parquet(
            f"{batch_dir}/counts"
        )


def _find_new_overlaps(region_hits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct region-motif overlaps in ``region_hits`` that are not in ``existing``.

    Equality is null-safe for fields inside a struct, so deduplication and the anti join share one shuffle.
    ``region_start`` is the first join key because it decides most comparisons in the join's sort.
    """
    keys = ["region_start", *REGION_SET_KEY, "zone", "chrom", "region_strand"]
    incoming, existing = (
        df.select(*keys, struct(*MOTIF).alias("motif"))
        for df in (region_hits, existing)
    )
    new_overlaps = incoming.distinct().join(
        existing.hint("merge"), [*keys, "motif"], "left_anti"
    )
    return new_overlaps.select(
        *[f"motif.{name}" if name in MOTIF else name for name in _OVERLAPS_SCHEMA.names]
    )
