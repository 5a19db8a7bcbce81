"""Find the individual sites that contain an enriched motif."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.operators.containment import join_contained_hits
from strandwise.operators.distribution import prepare_lookup, get_task_count_for_rows
from strandwise.operators.intervals import TILE_SIZE
from strandwise.operators.regions import Design
from strandwise.sources.workspace import materialize


def find_motif_targets(
    design: Design, regions: DataFrame, hits: DataFrame, motifs: DataFrame
) -> DataFrame:
    """Return the condition sites whose extended interval contains one of their comparison's ``motifs``.

    Each row has the site's original coordinates, its hit count, and the score, offset and relative strand of its
    best hit. Upstream offsets are negative.
    """
    motif_expr = "struct(motif_id, motif_alt_id) AS motif"
    motif_lookup = prepare_lookup(motifs.selectExpr("comparison", motif_expr))
    sites = (
        design.checked(regions)
        .filter("grp = 'condition' AND problem IS NULL")
        .selectExpr(
            "comparison",
            "chrom",
            "struct(region_start, region_end, region_id, region_strand) AS site",
            "new_start AS region_start",
            "new_end AS region_end",
        )
    )
    candidate_hits = hits.selectExpr("*", motif_expr).join(
        motif_lookup, "motif", "left_semi"
    )
    offset_expr = "if(site.region_strand = '+', best.motif_start - site.region_start, site.region_end - best.motif_end)"
    # Partition by site, which compresses well and lets both aggregates share a shuffle.
    # Long sites are further partitioned by motif.
    partition_key = f"xxhash64(chrom, site, if(region_end - region_start > {TILE_SIZE}, motif, NULL))"
    return (
        join_contained_hits(materialize(sites.distinct()), candidate_hits)
        .join(motif_lookup, ["comparison", "motif"], "left_semi")
        .withColumn("bundle", expr(partition_key))
        .repartition(get_task_count_for_rows(hits.sparkSession, hits.count()), "bundle")
        .groupBy("bundle", "comparison", "motif", "chrom", "site")
        .agg(
            expr("count(DISTINCT motif_start, motif_end, motif_strand) AS hit_count"),
            expr(
                "min(struct(-motif_logpval, motif_start, motif_end, motif_strand, motif_logpval)) AS best"
            ),
        )
        .selectExpr(
            "comparison",
            "motif.*",
            "chrom",
            "site.*",
            "hit_count",
            "best.motif_logpval AS best_logpval",
            f"{offset_expr} AS hit_offset",
            "best.motif_strand = site.region_strand AS same_strand",
        )
    )
