"""DuckDB SQL for the results of :mod:`strandwise.plans.backfills` that have no batch equivalent."""

from strandwise.plans.annotation_sql import (
    HIT_COLUMNS,
    MERGED_REGION_HITS,
    MERGED_WITH_MEMBER_COUNTS,
    REGION_COLUMNS,
)

DEDUPLICATED_HITS = f"""
SELECT {HIT_COLUMNS}, scan_id FROM stored_hits
QUALIFY row_number() OVER (PARTITION BY motif_chrom, motif_start, motif_end, motif_id, motif_strand
                           ORDER BY written_at, scan_id, motif_logpval, motif_alt_id NULLS FIRST, match_sequence) = 1
"""

COUNTED_MERGED_REGIONS = f"SELECT {REGION_COLUMNS}, member_count, region_score FROM ({MERGED_WITH_MEMBER_COUNTS})"

COUNTS_IN_EITHER_GROUP = f"""
WITH held AS MATERIALIZED (SELECT DISTINCT {REGION_COLUMNS}, motif_id, motif_alt_id FROM ({MERGED_REGION_HITS})),
sizes AS (
    SELECT comparison, count(*) FILTER (grp = 'condition') AS conditions, count(*) FILTER (grp = 'control') AS controls
    FROM (SELECT DISTINCT {REGION_COLUMNS} FROM held) GROUP BY comparison)
SELECT comparison, motif_id, motif_alt_id,
       count(*) FILTER (grp = 'condition') AS condition_withmotif,
       conditions - condition_withmotif AS condition_nomotif,
       count(*) FILTER (grp = 'control') AS control_withmotif,
       controls - control_withmotif AS control_nomotif
FROM held JOIN sizes USING (comparison) WHERE motif_id IS NOT NULL
GROUP BY comparison, motif_id, motif_alt_id, conditions, controls
"""
