"""DuckDB SQL for the results of :mod:`strandwise.plans.modelling` that do not require model fitting."""

from strandwise.plans.annotation_sql import REGION_COLUMNS
from strandwise.plans.archive_sql import REGION_TOTALS, fisher_tests_sql

MOTIF_COOCCURRENCE = f"""
WITH held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY comparison, grp, motif_id) AS holders
    FROM (SELECT DISTINCT {REGION_COLUMNS}, motif_id FROM archived_region_hits WHERE motif_start >= 0))
SELECT *, regions_both * group_regions / (regions_a * regions_b) AS lift
FROM (SELECT comparison, grp, x.motif_id AS motif_a, y.motif_id AS motif_b, x.holders AS regions_a,
             y.holders AS regions_b, count(*) AS regions_both, region_count AS group_regions
      FROM held AS x JOIN held AS y USING ({REGION_COLUMNS}) JOIN ({REGION_TOTALS}) USING (comparison, grp)
      WHERE x.motif_id < y.motif_id GROUP BY ALL)
"""

_SET_TABLES = f"""
WITH RECURSIVE numbered_regions AS MATERIALIZED (
    SELECT *, row_number() OVER () * if(grp = 'condition', 1, -1) AS region_no
    FROM (SELECT DISTINCT {REGION_COLUMNS} FROM archived_region_hits)),
totals AS (
    SELECT comparison, count(*) FILTER (region_no > 0) AS n1, count(*) FILTER (region_no < 0) AS n2
    FROM numbered_regions GROUP BY ALL HAVING n1 > 0 AND n2 > 0),
singles AS MATERIALIZED (
    SELECT comparison, n1, n2, motif_id, list(DISTINCT region_no) AS holders
    FROM archived_region_hits JOIN numbered_regions USING ({REGION_COLUMNS}) JOIN totals USING (comparison)
    WHERE motif_start >= 0 GROUP BY ALL),
sets AS (
    SELECT comparison, n1, n2, [motif_id] AS motifs, holders FROM singles
    UNION ALL
    SELECT comparison, s.n1, s.n2, list_append(motifs, motif_id), list_intersect(s.holders, m.holders) AS shared
    FROM sets AS s JOIN singles AS m USING (comparison)
    WHERE motif_id > motifs[-1] AND len(shared) >= 10 AND 200 * len(shared) >= s.n1 + s.n2)
SELECT comparison, array_to_string(motifs, ' ') AS motif_set, len(motifs)::INT AS set_size,
       len([no FOR no IN holders IF no > 0]) AS condition_withmotif, n1 - condition_withmotif AS condition_nomotif,
       len(holders) - condition_withmotif AS control_withmotif, n2 - control_withmotif AS control_nomotif
FROM sets WHERE len(motifs) > 1
"""

MOTIF_SETS = f"""
SELECT comparison, motif_set, set_size, condition_withmotif AS condition_withset, condition_nomotif AS condition_noset,
       control_withmotif AS control_withset, control_nomotif AS control_noset, log10_fdr
FROM ({fisher_tests_sql(_SET_TABLES)})
"""
