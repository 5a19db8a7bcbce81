"""DuckDB SQL for the results of :mod:`strandwise.plans.study` and :mod:`strandwise.plans.publishing`."""

from strandwise.plans.annotation_sql import MERGED_REGION_HITS, UNMERGED_REGION_HITS
from strandwise.plans.comparison_sql import STORED_HIT_ENRICHMENT
from strandwise.plans.ingest_sql import PARSED_TABLES
from strandwise.plans.scanning_sql import FORWARD_HITS, MOTIF_CATALOG

STUDY_HITS = f"{PARSED_TABLES} SELECT * FROM ({FORWARD_HITS})"

STUDY_ENRICHMENT = f"""
{PARSED_TABLES}, stored_hits AS MATERIALIZED ({FORWARD_HITS}) SELECT * FROM ({STORED_HIT_ENRICHMENT})
"""

PUBLISHED_MANIFEST = f"""
{PARSED_TABLES}, stored_hits AS MATERIALIZED ({FORWARD_HITS}),
outputs(kind, comparison, grp) AS (
    SELECT unnest(['allmotifs.meme', 'allmotifs.bed']), NULL::VARCHAR, NULL::VARCHAR
    UNION SELECT unnest(['unmerged.tsv.gz', 'merged.tsv.gz']), comparison, grp FROM comparisons
    UNION SELECT 'results.tsv', comparison, NULL FROM comparisons),
published(kind, comparison, grp, motif_id) AS (
    SELECT 'unmerged.tsv.gz', comparison, grp, motif_id FROM ({UNMERGED_REGION_HITS})
    UNION ALL SELECT 'merged.tsv.gz', comparison, grp, motif_id FROM ({MERGED_REGION_HITS})
    UNION ALL SELECT 'results.tsv', comparison, NULL, motif_id FROM ({STORED_HIT_ENRICHMENT})
    UNION ALL SELECT 'allmotifs.meme', NULL, NULL, motif_id FROM ({MOTIF_CATALOG})
    UNION ALL SELECT 'allmotifs.bed', NULL, NULL, motif_id FROM stored_hits)
SELECT coalesce('comparisons/' || o.comparison || '/', 'motifs/') || concat_ws('_', o.comparison, o.grp, o.kind)
           AS output_path,
       o.comparison, o.grp, count(p.kind) AS record_count, count(p.kind) - count(motif_id) AS no_hit_records,
       count(DISTINCT motif_id) AS motif_count
FROM outputs AS o LEFT JOIN published AS p
ON o.kind = p.kind AND o.comparison IS NOT DISTINCT FROM p.comparison AND o.grp IS NOT DISTINCT FROM p.grp
GROUP BY o.kind, o.comparison, o.grp
"""
