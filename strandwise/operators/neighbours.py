"""Proximity analyses: spacing and redundancy between motifs, and distances from sites to hits.

Neighbours are found and counted within each tile's task, which avoids producing a row per pair of hits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from strandwise.functions.batches import sorted_unique
from strandwise.operators.distribution import salt_hot_keys, get_task_count
from strandwise.operators.tiling import HIT_TILE_SIZE, TileHits, pack_hits
from strandwise.sources.workspace import materialize


def _group_by_tile(
    df: DataFrame, keys: Sequence[str] = ("tile", "chrom")
) -> GroupedData:
    return df.repartition(get_task_count(df.sparkSession), *keys).groupBy(*keys)


def compute_motif_spacing(hits: DataFrame, max_gap: int = 50) -> DataFrame:
    """For each motif pair, count how often one follows the other within ``max_gap`` bases and find the modal gap."""

    def count_gaps(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile_hits = TileHits.unpack(pa.Table.from_batches(batches))
        owned_idx = np.flatnonzero(tile_hits.end // HIT_TILE_SIZE == key[0].as_py())
        shape = len(tile_hits.names), len(tile_hits.names), max_gap + 1, 2
        for left, right in tile_hits.starting_within(
            tile_hits.end[owned_idx], tile_hits.end[owned_idx] + max_gap + 1
        ):
            left = owned_idx[left]
            a = tile_hits.motif[left]
            b = tile_hits.motif[right]
            gap = tile_hits.start[right] - tile_hits.end[left]
            same_strand = tile_hits.forward[left] == tile_hits.forward[right]
            flat_idx = np.ravel_multi_index(
                (np.minimum(a, b), np.maximum(a, b), gap, same_strand), shape
            )
            flat_idx, counts = np.unique(flat_idx[a != b], return_counts=True)
            a, b, gap, same_strand = np.unravel_index(flat_idx, shape)
            motif_columns = {
                "motif_a": tile_hits.names.take(a),
                "motif_b": tile_hits.names.take(b),
            }
            yield pa.record_batch(
                {
                    **motif_columns,
                    "gap": gap,
                    "pairs": counts,
                    "same_strand": counts * same_strand,
                }
            )

    return (
        _group_by_tile(pack_hits(hits, margin=max_gap + 1))
        .applyInArrow(
            count_gaps,
            "motif_a string, motif_b string, gap long, pairs long, same_strand long",
        )
        .groupBy("motif_a", "motif_b", "gap")
        .agg(expr("sum(pairs) AS pairs"), expr("sum(same_strand) AS same_strand"))
        .groupBy("motif_a", "motif_b")
        .agg(
            expr("sum(pairs) AS pair_count"),
            expr("sum(same_strand) AS same_strand_pairs"),
            expr("int(max_by(gap, struct(pairs, -gap))) AS top_gap"),
            expr("max(pairs) AS top_gap_pairs"),
        )
    )


def find_redundant_pairs(hits: DataFrame, min_fraction: float = 0.25) -> DataFrame:
    """Return ordered motif pairs where at least ``min_fraction`` of the first motif's hits overlap the second's.

    An overlap must cover at least half of the narrower hit. Every hit overlaps itself, so a motif's
    self-pair gives its total hit count.
    """
    return (
        _group_by_tile(pack_hits(hits))
        .applyInArrow(
            _count_overlapping_hits,
            "motif_a string, motif_b string, crossing_hit string, hits long",
        )
        .groupBy("motif_a", "motif_b", "crossing_hit")
        .agg(expr("if(crossing_hit IS NULL, sum(hits), 1) AS hits"))
        .groupBy("motif_a", "motif_b")
        .agg(expr("sum(hits) AS shared_hits"))
        .selectExpr(
            "motif_a",
            "motif_b",
            "max(shared_hits) OVER (PARTITION BY motif_a) AS hits_a",
            "shared_hits",
        )
        .filter(f"motif_a != motif_b AND shared_hits >= {min_fraction!r}D * hits_a")
        .selectExpr("*", "shared_hits / hits_a AS shared_fraction")
    )


def _count_overlapping_hits(
    key: tuple[pa.Scalar, ...], packed_hits: pa.Table
) -> pa.Table:
    """Count a tile's overlapping hits per motif pair, labelling those that span tiles for later deduplication."""
    hits = TileHits.unpack(packed_hits)
    tile = key[0].as_py()
    chrom = key[1].as_py()
    width = hits.end - hits.start
    num_motifs = len(hits.names)
    pair_keys = []
    for a, b in hits.starting_within(hits.start, hits.end):
        overlaps = 2 * (
            np.minimum(hits.end[a], hits.end[b]) - hits.start[b]
        ) >= np.minimum(width[a], width[b])
        a, b = a[overlaps], b[overlaps]
        pair_keys.append(
            sorted_unique(
                np.concatenate(
                    [a * num_motifs + hits.motif[b], b * num_motifs + hits.motif[a]]
                )
            )
        )
    hit_idx, other_motif = np.divmod(
        sorted_unique(np.concatenate(pair_keys)), num_motifs
    )

    spans_tiles = (hits.start < tile * HIT_TILE_SIZE) | (
        hits.end > (tile + 1) * HIT_TILE_SIZE
    )
    labels = [
        None,
        *[
            f"{hits.start[i]} {hits.end[i]} {hits.forward[i]} {chrom}"
            for i in np.flatnonzero(spans_tiles)
        ],
    ]
    shape = num_motifs, num_motifs, len(labels)
    flat_idx = np.ravel_multi_index(
        (
            hits.motif[hit_idx],
            other_motif,
            (np.cumsum(spans_tiles) * spans_tiles)[hit_idx],
        ),
        shape,
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    a, b, label_idx = np.unravel_index(flat_idx, shape)
    columns = [
        hits.names.take(a),
        hits.names.take(b),
        pa.array(labels, hits.names.type).take(label_idx),
        counts,
    ]
    return pa.table(columns, ["motif_a", "motif_b", "crossing_hit", "hits"])


def find_motif_families(motifs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each ``motif_id`` with the smallest id in its connected component of ``motif_a, motif_b`` pairs.

    Each iteration hooks a component onto its lowest-labelled neighbour and applies pointer jumping,
    so the number of iterations is roughly logarithmic in the length of a chain.
    """
    edges = materialize(
        pairs.selectExpr(
            "stack(2, motif_a, motif_b, motif_b, motif_a) AS (motif_id, neighbour)"
        )
    )
    labels = edges.groupBy("motif_id").agg(
        expr("least(motif_id, min(neighbour)) AS family_id")
    )
    while True:
        neighbour_labels = labels.selectExpr(
            "motif_id AS neighbour", "family_id AS offer"
        )
        updates = materialize(
            edges.join(labels, "motif_id")
            .join(neighbour_labels, "neighbour")
            .filter("offer < family_id")
        )
        if updates.isEmpty():
            break
        parent_labels = (
            labels.selectExpr("motif_id", "family_id AS neighbour")
            .join(neighbour_labels, "neighbour")
            .drop("neighbour")
        )
        candidates = parent_labels.unionByName(
            updates.selectExpr(
                "explode(array(motif_id, family_id)) AS motif_id", "offer"
            )
        )
        labels = materialize(
            candidates.groupBy("motif_id").agg(expr("min(offer) AS family_id"))
        )
    return (
        motifs.selectExpr("motif_id")
        .distinct()
        .join(labels, "motif_id", "left")
        .selectExpr("motif_id", "coalesce(family_id, motif_id) AS family_id")
        .selectExpr("*", "count(*) OVER (PARTITION BY family_id) AS family_size")
    )


def compute_nearest_hit_distances(
    regions: DataFrame, hits: DataFrame, near_threshold: int = 200
) -> DataFrame:
    """Summarize the distance from each distinct site to its nearest hit, per region file and motif.

    Each tile receives its own sites and hits, plus each motif's nearest hit on either side of the tile
    at any distance. Tiles with many sites are salted to spread them across tasks.
    """
    sites = materialize(
        regions.filter("region_start >= 0 AND region_end >= region_start")
        .selectExpr(
            "file_path",
            "chrom",
            "region_start",
            "region_end",
            f"region_start div {HIT_TILE_SIZE} AS tile",
        )
        .distinct()
    )
    candidate_hits = pack_hits(hits).unionByName(_find_flanking_hits(sites, hits))
    sites, candidate_hits, keys = salt_hot_keys(
        sites, candidate_hits, ["tile", "chrom"]
    )

    def aggregate_tile(tile_sites: pa.Table, packed_hits: pa.Table) -> pa.Table:
        if not (len(tile_sites) and len(packed_hits)):
            return pa.table({})
        return _aggregate_distances(
            tile_sites, TileHits.unpack(packed_hits), near_threshold
        )

    return (
        _group_by_tile(sites, keys)
        .cogroup(_group_by_tile(candidate_hits, keys))
        .applyInArrow(
            aggregate_tile,
            "file_path string, motif_id string, sites long, close long, total double, furthest long",
        )
        .groupBy("file_path", "motif_id")
        .agg(
            expr("sum(sites) AS site_count"),
            expr(f"sum(close) AS sites_within_{near_threshold}"),
            expr("sum(total) / sum(sites) AS mean_distance"),
            expr("max(furthest) AS max_distance"),
        )
    )


def _find_flanking_hits(sites: DataFrame, hits: DataFrame) -> DataFrame:
    """Return packed placeholders for each motif's nearest hits before and after every tile that has sites."""
    hit_bounds = hits.groupBy(
        expr("motif_chrom AS chrom"),
        "motif_id",
        expr(f"motif_start div {HIT_TILE_SIZE} AS tile"),
    ).agg(expr("min(motif_start) AS first_start"), expr("max(motif_end) AS last_end"))
    tiles, motifs, join_keys = salt_hot_keys(
        sites.selectExpr("chrom", "tile").distinct(),
        hit_bounds.selectExpr("chrom", "motif_id").distinct(),
        ["chrom"],
    )
    query_tiles = tiles.join(motifs, join_keys).selectExpr("chrom", "motif_id", "tile")
    window_template = "PARTITION BY chrom, motif_id ORDER BY tile {} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        hit_bounds.unionByName(query_tiles, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"max(last_end) OVER ({window_template.format('ASC')}) AS before",
            f"min(first_start) OVER ({window_template.format('DESC')}) AS after",
        )
        .filter("first_start IS NULL")
        .selectExpr(
            "chrom",
            "tile",
            "motif_id",
            "stack(2, -1L, before, after, after) AS (low, high)",
        )
        .filter("high IS NOT NULL")
        .selectExpr(
            "* EXCEPT (low, high)",
            "array(low) AS starts",
            "array(high) AS ends",
            "array(true) AS forward",
        )
    )


def _aggregate_distances(
    sites: pa.Table, hits: TileHits, near_threshold: int
) -> pa.Table:
    sites = sites.sort_by([("file_path", "ascending"), ("region_start", "ascending")])
    files, site_counts = sites["file_path"].value_counts().flatten()
    file_offsets = np.cumsum(site_counts) - site_counts
    site_starts = sites["region_start"].to_numpy()
    site_ends = sites["region_end"].to_numpy()
    near_counts, max_distances = np.zeros((2, len(hits.names), len(files)), np.int64)
    distance_sums = np.zeros(near_counts.shape)
    int64_max = np.iinfo(np.int64).max
    hits_by_motif = np.split(
        np.argsort(hits.motif, kind="stable"), np.cumsum(np.bincount(hits.motif))[:-1]
    )
    for motif, hit_idx in enumerate(hits_by_motif):
        hit_starts = hits.start[hit_idx]
        running_max_end = np.maximum.accumulate(hits.end[hit_idx])
        next_idx = np.searchsorted(hit_starts, site_starts, side="right")
        prev_distance = np.where(
            next_idx > 0, site_starts - running_max_end[next_idx - 1], int64_max
        )
        next_distance = np.where(
            next_idx < len(hit_starts),
            hit_starts.take(next_idx, mode="clip") - site_ends,
            int64_max,
        )
        distances = np.maximum(np.minimum(prev_distance, next_distance), 0)
        near_counts[motif] = np.add.reduceat(distances <= near_threshold, file_offsets)
        distance_sums[motif] = np.add.reduceat(distances, file_offsets, dtype=float)
        max_distances[motif] = np.maximum.reduceat(distances, file_offsets)
    motif_idx, file_idx = np.indices(near_counts.shape).reshape(2, -1)
    return pa.table(
        {
            "file_path": files.take(file_idx),
            "motif_id": hits.names.take(motif_idx),
            "sites": site_counts.take(file_idx),
            "close": near_counts.ravel(),
            "total": distance_sums.ravel(),
            "furthest": max_distances.ravel(),
        }
    )
