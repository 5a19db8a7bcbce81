"""DuckDB SQL for the results of :mod:`strandwise.plans.hit_store`."""

from strandwise.plans.annotation_sql import HIT_COLUMNS
from strandwise.plans.scanning_sql import CHROM_SIZES, GENOME_BASES

_DISTINCT_HITS = """
SELECT row_number() OVER () AS hit, * FROM (
    SELECT motif_id, motif_chrom AS chrom, motif_start AS low, motif_end AS high, motif_strand AS strand,
           max(motif_logpval) AS strength
    FROM stored_hits GROUP BY ALL)
"""

ALL_HITS = f"SELECT {HIT_COLUMNS} FROM stored_hits"

NUMBERED_HITS = f"""
SELECT row_number() OVER (ORDER BY motif_chrom, motif_start, motif_end, motif_id, motif_logpval, motif_strand,
                                   motif_alt_id NULLS FIRST, match_sequence) AS line_no, {HIT_COLUMNS}
FROM stored_hits
"""

LATEST_SCAN_HITS = f"""
SELECT DISTINCT {HIT_COLUMNS}, scan_id FROM stored_hits
QUALIFY rank() OVER (PARTITION BY motif_id, motif_chrom ORDER BY written_at DESC, scan_id DESC) = 1
"""

SCAN_HEALTH = f"""
WITH hits AS MATERIALIZED (SELECT row_number() OVER () AS hit, * FROM stored_hits),
spelled AS (
    SELECT hit, string_agg(letter, '' ORDER BY pos) AS letters
    FROM (SELECT hit, motif_chrom AS chrom, unnest(range(motif_start, motif_end)) AS pos FROM hits)
    JOIN ({GENOME_BASES}) USING (chrom, pos) GROUP BY hit),
outcomes AS (
    SELECT scan_id, motif_id,
           CASE WHEN chrom_size IS NULL THEN 1 WHEN motif_end > chrom_size THEN 2
                WHEN upper(match_sequence)
                     = if(motif_strand = '-', reverse(translate(letters, 'ACGT', 'TGCA')), letters)
                THEN 3 ELSE 4 END AS outcome
    FROM hits LEFT JOIN spelled USING (hit) LEFT JOIN ({CHROM_SIZES}) ON chrom = motif_chrom)
SELECT scan_id, motif_id, count(*) AS hit_rows, count(*) FILTER (outcome = 1) AS unknown_chrom,
       count(*) FILTER (outcome = 2) AS past_end, count(*) FILTER (outcome = 3) AS confirmed,
       count(*) FILTER (outcome = 4) AS mismatched, confirmed < hit_rows AS stale
FROM outcomes GROUP BY scan_id, motif_id
"""

COVERAGE_RUNS = f"""
WITH depths AS (
    SELECT chrom, pos, count(*) AS depth
    FROM (SELECT chrom, unnest(range(low, high)) AS pos FROM ({_DISTINCT_HITS})) GROUP BY ALL)
SELECT chrom, min(pos) AS run_start, max(pos) + 1 AS run_end, depth
FROM (SELECT *, pos - row_number() OVER (PARTITION BY chrom, depth ORDER BY pos) AS run FROM depths)
GROUP BY chrom, depth, run
"""

HIT_CLUSTERS = f"""
WITH opened AS (
    SELECT *, coalesce(low - 50 > max(high) OVER (PARTITION BY motif_id, chrom ORDER BY low
                                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ({_DISTINCT_HITS}))
SELECT motif_id, chrom, min(low) AS cluster_start, max(high) AS cluster_end, count(*) AS hit_count,
       max(strength) AS best_logpval
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY motif_id, chrom ORDER BY low) AS chain FROM opened)
GROUP BY motif_id, chrom, chain HAVING count(*) >= 3
"""

SITE_COUNT_MATRICES = """
WITH letters AS (
    SELECT motif_id, generate_subscripts(word, 1)::INT AS motif_pos, unnest(word) AS base
    FROM (SELECT DISTINCT motif_id, motif_chrom, motif_start, motif_strand,
                 string_split(upper(match_sequence), '') AS word
          FROM stored_hits)),
shares AS (
    SELECT motif_id, motif_pos, base, count(*) AS n, n / sum(n) OVER (PARTITION BY motif_id, motif_pos) AS share
    FROM letters GROUP BY motif_id, motif_pos, base)
SELECT motif_id, motif_pos, max(if(base = 'A', n, 0)) AS count_a, max(if(base = 'C', n, 0)) AS count_c,
       max(if(base = 'G', n, 0)) AS count_g, max(if(base = 'T', n, 0)) AS count_t,
       first(base ORDER BY n DESC, base) AS consensus, 2 + sum(share * log2(share)) AS information_bits
FROM shares GROUP BY ALL
"""

FREQUENT_WORDS = """
SELECT upper(match_sequence) AS word, count(*) AS approx_rows FROM stored_hits
GROUP BY word HAVING 1000 * count(*) >= (SELECT count(*) FROM stored_hits)
"""

NEAREST_HIT_DISTANCES = """
WITH distances AS (
    SELECT file_path, motif_id, min(greatest(0, motif_start - region_end, region_start - motif_end)) AS distance
    FROM regions JOIN stored_hits ON motif_chrom = chrom WHERE region_start BETWEEN 0 AND region_end
    GROUP BY file_path, chrom, region_start, region_end, motif_id)
SELECT file_path, motif_id, count(*) AS site_count, count(*) FILTER (distance <= 200) AS sites_within_200,
       avg(distance) AS mean_distance, max(distance) AS max_distance
FROM distances GROUP BY ALL
"""

MOTIF_SPACING = f"""
WITH hits AS MATERIALIZED ({_DISTINCT_HITS}),
gaps AS (
    SELECT least(x.motif_id, y.motif_id) AS motif_a, greatest(x.motif_id, y.motif_id) AS motif_b, gap,
           count(*) AS pairs, count(*) FILTER (x.strand = y.strand) AS same
    FROM (SELECT *, unnest(range(51)) AS gap FROM hits) AS x
    JOIN hits AS y ON y.chrom = x.chrom AND y.low = x.high + gap AND y.motif_id != x.motif_id GROUP BY ALL)
SELECT motif_a, motif_b, sum(pairs)::BIGINT AS pair_count, sum(same)::BIGINT AS same_strand_pairs,
       first(gap ORDER BY pairs DESC, gap)::INT AS top_gap, max(pairs) AS top_gap_pairs
FROM gaps GROUP BY ALL
"""

REDUNDANT_PAIRS = f"""
WITH hits AS MATERIALIZED ({_DISTINCT_HITS}),
positions AS MATERIALIZED (SELECT hit, motif_id, chrom, high - low AS width, unnest(range(low, high)) AS pos FROM hits),
coinciding AS (
    SELECT x.hit, x.motif_id AS motif_a, y.motif_id AS motif_b
    FROM positions AS x JOIN positions AS y USING (chrom, pos) WHERE x.motif_id != y.motif_id
    GROUP BY x.hit, y.hit, motif_a, motif_b HAVING 2 * count(*) >= min(least(x.width, y.width)))
SELECT motif_a, motif_b, hits_a, count(DISTINCT hit) AS shared_hits, shared_hits / hits_a AS shared_fraction
FROM coinciding JOIN (SELECT motif_id AS motif_a, count(*) AS hits_a FROM hits GROUP BY ALL) USING (motif_a)
GROUP BY motif_a, motif_b, hits_a HAVING 4 * shared_hits >= hits_a
"""

MOTIF_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([motif_a, motif_b]) AS relative, unnest([motif_b, motif_a]) AS next FROM ({REDUNDANT_PAIRS})),
relatives(motif_id, relative) AS (
    SELECT DISTINCT motif_id, motif_id FROM stored_hits
    UNION
    SELECT motif_id, next FROM relatives JOIN links USING (relative))
SELECT motif_id, min(relative) AS family_id, count(*) AS family_size FROM relatives GROUP BY motif_id
"""

COMPACTED_BATCHES = """
WITH ranked AS (
    SELECT *, strftime(make_timestamp(epoch_us(written_at)), '%Y-%m-%d') AS batch_day,
           rank() OVER (PARTITION BY motif_id, motif_chrom ORDER BY written_at DESC, scan_id DESC) = 1 AS is_current
    FROM (SELECT *, count(*) AS copies FROM stored_hits GROUP BY ALL))
SELECT batch_day, motif_id, 'load-' || batch_day AS removable_by, sum(copies)::BIGINT AS stored_rows,
       sum(if(is_current, 0, copies))::BIGINT AS replaced_rows, count(*) FILTER (is_current) AS kept_rows,
       sum(if(is_current, copies - 1, 0))::BIGINT AS repeated_rows,
       avg(motif_logpval) FILTER (is_current) AS mean_logpval
FROM ranked GROUP BY batch_day, motif_id
"""
