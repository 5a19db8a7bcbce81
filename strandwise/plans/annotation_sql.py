"""DuckDB SQL for the results of :mod:`strandwise.plans.annotation`."""

from strandwise.plans.ingest_sql import PARSED_TABLES
from strandwise.plans.scanning_sql import CHROM_SIZES, GENOME_BASES

REGION_COLUMNS = "comparison, grp, chrom, region_start, region_end, region_strand"
HIT_COLUMNS = "motif_chrom, motif_start, motif_end, motif_id, motif_logpval, motif_strand, motif_alt_id, match_sequence"
CONTAINMENT_CONDITION = (
    "motif_chrom = chrom AND motif_start >= region_start AND motif_end <= region_end"
)

GROUP_REGIONS = "SELECT * FROM comparisons JOIN regions USING (file_path)"

WIDENED_REGIONS = f"""
SELECT *, least(chrom_size, greatest(0, region_start::HUGEINT - if(region_strand = '-', dnstream, upstream))) AS low,
          least(chrom_size, greatest(0, region_end::HUGEINT + if(region_strand = '-', upstream, dnstream))) AS high
FROM ({GROUP_REGIONS}) LEFT JOIN ({CHROM_SIZES}) USING (chrom)
"""

EXTENDED_REGIONS = f"""
SELECT comparison, grp, chrom, low::BIGINT AS region_start, high::BIGINT AS region_end,
       region_id, region_score, region_strand
FROM ({WIDENED_REGIONS}) AS r
WHERE chrom_size IS NOT NULL AND r.region_start BETWEEN 0 AND r.region_end AND low < high
"""

REJECTED_REGION_SUMMARY = f"""
WITH outcomes AS (
    SELECT comparison, grp,
           CASE WHEN chrom_size IS NULL THEN 1 WHEN region_start NOT BETWEEN 0 AND region_end THEN 2
                WHEN low >= high THEN 3 WHEN region_strand IN ('+', '-') THEN 5 ELSE 4 END AS outcome
    FROM ({WIDENED_REGIONS}))
SELECT *, min(usable) OVER (PARTITION BY comparison) > 0 AS runnable
FROM (SELECT comparison, grp, file_path, count(outcome) AS region_rows,
             count(*) FILTER (outcome = 1) AS unknown_chrom, count(*) FILTER (outcome = 2) AS bad_interval,
             count(*) FILTER (outcome = 3) AS emptied, count(*) FILTER (outcome = 4) AS unstranded,
             count(*) FILTER (outcome = 5) AS usable
      FROM comparisons LEFT JOIN outcomes USING (comparison, grp) GROUP BY ALL)
"""

# Gaps and islands: a new merged region begins at each start position that no earlier region overlaps.
MERGED_WITH_MEMBER_COUNTS = f"""
WITH members AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY comparison, grp, chrom, region_strand) AS track
    FROM ({EXTENDED_REGIONS}) WHERE region_strand IN ('+', '-')),
beginnings AS (
    SELECT DISTINCT track, region_start AS beginning FROM members
    QUALIFY region_start >= coalesce(max(region_end) OVER (
        PARTITION BY track ORDER BY region_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
SELECT comparison, grp, chrom, beginning AS region_start, max(m.region_end) AS region_end,
       string_agg(coalesce(m.region_id, '.'), ',' ORDER BY m.region_start, m.region_end, coalesce(m.region_id, '.'))
           AS region_id,
       max(region_score) AS region_score, region_strand, count(*) AS member_count
FROM members AS m ASOF JOIN beginnings AS b ON m.track = b.track AND m.region_start >= beginning
GROUP BY comparison, grp, chrom, beginning, region_strand
"""

MERGED_REGIONS = f"SELECT * EXCLUDE (member_count) FROM ({MERGED_WITH_MEMBER_COUNTS})"


def _join_hits_sql(regions: str) -> str:
    return f"SELECT r.*, {HIT_COLUMNS} FROM ({regions}) AS r LEFT JOIN stored_hits ON {CONTAINMENT_CONDITION}"


UNMERGED_REGION_HITS = _join_hits_sql(EXTENDED_REGIONS)
MERGED_REGION_HITS = _join_hits_sql(MERGED_REGIONS)

REGION_MOTIF_MATRIX = f"""
SELECT {REGION_COLUMNS}, motif_id, count(DISTINCT (motif_start, motif_end, motif_strand)) AS hit_count,
       count(DISTINCT (motif_start, motif_end)) FILTER (motif_strand = region_strand) AS sense_hits,
       max(motif_logpval) AS best_logpval
FROM ({MERGED_REGION_HITS}) WHERE motif_id IS NOT NULL GROUP BY ALL
"""

_REGION_POSITIONS = f"SELECT {REGION_COLUMNS}, unnest(range(region_start, region_end)) AS pos FROM ({MERGED_REGIONS})"

GROUP_OVERLAP = f"""
WITH positions AS (
    SELECT *, min(grp) OVER place != max(grp) OVER place AS shared FROM ({_REGION_POSITIONS})
    WINDOW place AS (PARTITION BY comparison, chrom, pos))
SELECT comparison, grp, count(*) FILTER (pos = region_start) AS region_count,
       count(DISTINCT (chrom, region_start, region_strand)) FILTER (shared) AS overlapping_regions,
       count(DISTINCT (chrom, pos)) FILTER (pos IS NOT NULL) AS covered_bases,
       count(DISTINCT (chrom, pos)) FILTER (shared) AS shared_bases
FROM comparisons LEFT JOIN positions USING (comparison, grp) GROUP BY ALL
"""

REGION_SEQUENCES = f"""
WITH letters AS (
    SELECT p.*, if(letter IN ('A', 'C', 'G', 'T'), letter, 'N') AS base
    FROM ({_REGION_POSITIONS}) AS p LEFT JOIN ({GENOME_BASES}) USING (chrom, pos))
SELECT {REGION_COLUMNS},
       string_agg(if(region_strand = '-', translate(base, 'ACGT', 'TGCA'), base), ''
                  ORDER BY if(region_strand = '-', -pos, pos)) AS seq,
       count(*) FILTER (base IN ('C', 'G')) AS gc_bases, count(*) FILTER (base != 'N') AS known_bases
FROM letters GROUP BY ALL
"""

FETCHED_SEQUENCES = f"{PARSED_TABLES} SELECT * FROM ({REGION_SEQUENCES})"

GC_STRATA = f"""
SELECT {REGION_COLUMNS}, least(9, 10 * gc_bases // known_bases)::INT AS gc_stratum
FROM ({REGION_SEQUENCES}) WHERE known_bases > 0
"""

LATEST_UPDATES = """
SELECT * FROM region_updates
QUALIFY row_number() OVER (PARTITION BY file_path, region_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

EDITED_REGIONS = f"""
SELECT * EXCLUDE (update_id, updated_at, removed), update_id FROM ({LATEST_UPDATES}) WHERE NOT removed
"""

UPDATED_REGIONS = f"""
{EDITED_REGIONS} UNION ALL BY NAME SELECT * FROM regions ANTI JOIN region_updates USING (file_path, region_id)
"""

SITE_GENES = """
WITH usable AS MATERIALIZED (
    SELECT *, if(region_strand = '+', region_start, region_end - 1) AS anchor, row_number() OVER () AS site_no
    FROM (SELECT DISTINCT * EXCLUDE (region_score) FROM regions)
    WHERE 0 <= region_start AND region_start < region_end AND region_strand IN ('+', '-')),
genes AS (
    SELECT chrom, region_id AS gene_id, region_start AS gene_start, region_end AS gene_end,
           region_strand AS gene_strand, anchor AS gene_anchor
    FROM usable WHERE file_path = 'annotation/gene_bodies.bed'),
pairs AS (
    SELECT *, CASE WHEN gene_strand = region_strand AND abs(anchor - gene_anchor) <= 30 THEN 1
                   WHEN anchor >= gene_start AND anchor < gene_end THEN if(gene_strand = region_strand, 2, 3)
                   ELSE 4 END AS class_no
    FROM usable LEFT JOIN genes USING (chrom) WHERE file_path != 'annotation/gene_bodies.bed')
SELECT file_path, chrom, region_start, region_end, region_id, region_strand,
       ['genic', 'intragenic', 'antisense', 'intergenic'][class_no] AS site_class,
       gene_id, gene_start, gene_end, gene_strand, (anchor - gene_anchor) * if(gene_strand = '-', -1, 1) AS gene_offset
FROM pairs
QUALIFY 1 = row_number() OVER (
    PARTITION BY site_no
    ORDER BY class_no, abs(anchor - gene_anchor), gene_start, gene_end, gene_strand, gene_id NULLS FIRST)
"""
