"""DuckDB SQL for the results of :mod:`strandwise.plans.comparison`.

Query variants override an input table by shadowing it with a CTE of the same name.
"""

from strandwise.plans.annotation_sql import (
    GC_STRATA,
    CONTAINMENT_CONDITION,
    MERGED_REGION_HITS,
    REGION_COLUMNS,
    REGION_SEQUENCES,
    UPDATED_REGIONS,
    WIDENED_REGIONS,
)
from strandwise.plans.archive_sql import (
    enrichment_sql,
    contingency_tables_sql,
    fisher_tests_sql,
)
from strandwise.plans.scanning_sql import HITS_ON_BOTH_STRANDS

STORED_HIT_ENRICHMENT = enrichment_sql(MERGED_REGION_HITS)

SCANNED_ENRICHMENT = f"""
WITH stored_hits AS MATERIALIZED ({HITS_ON_BOTH_STRANDS}) SELECT * FROM ({STORED_HIT_ENRICHMENT})
"""

REFRESHED_ENRICHMENT = f"""
WITH updated AS MATERIALIZED ({UPDATED_REGIONS})
SELECT *, comparison IN (SELECT comparison FROM comparisons SEMI JOIN region_updates USING (file_path)) AS refreshed
FROM (WITH regions AS (FROM updated) SELECT * FROM ({STORED_HIT_ENRICHMENT}))
"""


def _tests_for_config_sql(configuration: str) -> str:
    """Build the Fisher test query for a configuration, flattening its ``comparison`` struct into leading columns."""
    return f"""
WITH configuration AS ({configuration})
SELECT unnest(comparison), * EXCLUDE (comparison, neg_log10_p)
FROM (WITH comparisons AS (FROM configuration) SELECT * FROM ({fisher_tests_sql(contingency_tables_sql(MERGED_REGION_HITS))}))
"""


UPSTREAM_SWEEP = _tests_for_config_sql("""
SELECT {'upstream': distance, 'comparison': comparison} AS comparison, grp, file_path, distance AS upstream, dnstream
FROM comparisons, unnest([50, 100, 200, 500]::BIGINT[]) AS distances(distance)
""")

FILE_PAIR_TESTS = _tests_for_config_sql("""
WITH files AS (SELECT DISTINCT file_path AS name FROM regions)
SELECT {'condition_file': x.name, 'control_file': y.name} AS comparison, unnest(['condition', 'control']) AS grp,
       unnest([x.name, y.name]) AS file_path, 200 AS upstream, 0 AS dnstream
FROM files AS x JOIN files AS y ON x.name < y.name
""")

GC_ADJUSTED_TESTS = f"""
WITH stratified AS MATERIALIZED ({GC_STRATA}),
held AS MATERIALIZED (SELECT DISTINCT {REGION_COLUMNS}, motif_id, true AS holds FROM stratified JOIN stored_hits ON {CONTAINMENT_CONDITION}),
tested AS (SELECT comparison, motif_id FROM held GROUP BY ALL HAVING count(DISTINCT grp) = 2),
strata AS (
    SELECT comparison, motif_id, count(*)::DOUBLE AS n,
           count(holds) FILTER (grp = 'condition')::DOUBLE AS a, count(*) FILTER (grp = 'condition') - a AS b,
           count(holds) FILTER (grp = 'control')::DOUBLE AS c, count(*) FILTER (grp = 'control') - c AS d
    FROM tested JOIN stratified USING (comparison) LEFT JOIN held USING ({REGION_COLUMNS}, motif_id)
    GROUP BY comparison, motif_id, gc_stratum HAVING count(DISTINCT grp) = 2),
sums AS (
    SELECT comparison, motif_id, count(n)::INT AS strata_used, sum(a * d / n) AS top, sum(b * c / n) AS bottom,
           pow(sum(a - (a + b) * (a + c) / n), 2)
               / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0) AS chi2
    FROM tested LEFT JOIN strata USING (comparison, motif_id) GROUP BY ALL)
SELECT comparison, motif_id, strata_used,
       CASE WHEN bottom > 0 THEN top / bottom WHEN top > 0 THEN 'inf'::DOUBLE END AS adjusted_odds_ratio,
       if(chi2 < 1e-9, 0, chi2) AS cmh_chi2
FROM sums
"""

_REGION_WORDS = f"""
SELECT {REGION_COLUMNS}, unnest(regexp_extract_all(substr(seq, frame), '.{{1,6}}')) AS word
FROM ({REGION_SEQUENCES}), generate_series(1, 6) AS frames(frame)
"""

WORD_TESTS = f"""
SELECT comparison, word, condition_withmotif AS condition_withword, condition_nomotif AS condition_noword,
       control_withmotif AS control_withword, control_nomotif AS control_noword, log10_fdr
FROM ({fisher_tests_sql(contingency_tables_sql(_REGION_WORDS, "word", "length(word) = 6 AND NOT contains(word, 'N')"))})
"""

ENRICHED_MOTIF_TARGETS = f"""
WITH sites AS MATERIALIZED (
    SELECT DISTINCT comparison, chrom, region_start, region_end, region_id, region_strand, low, high FROM ({WIDENED_REGIONS})
    WHERE grp = 'condition' AND region_strand IN ('+', '-') AND chrom_size IS NOT NULL
      AND region_start BETWEEN 0 AND region_end AND low < high),
hits AS MATERIALIZED (
    SELECT comparison, h.* FROM ({STORED_HIT_ENRICHMENT}) AS e JOIN stored_hits AS h
    ON h.motif_id = e.motif_id AND h.motif_alt_id IS NOT DISTINCT FROM e.motif_alt_id
    WHERE log10_fdr > 2 AND log2_odds_ratio >= 0)
SELECT s.comparison, motif_id, motif_alt_id, chrom, region_start, region_end, region_id, region_strand,
       count(DISTINCT (motif_start, motif_end, motif_strand)) OVER target AS hit_count, motif_logpval AS best_logpval,
       if(region_strand = '+', motif_start - region_start, region_end - motif_end) AS hit_offset,
       motif_strand = region_strand AS same_strand
FROM sites AS s JOIN hits AS h
ON s.comparison = h.comparison AND motif_chrom = chrom AND motif_start >= low AND motif_end <= high
WINDOW target AS (
    PARTITION BY s.comparison, motif_id, motif_alt_id, chrom, region_start, region_end, region_id, region_strand)
QUALIFY row_number() OVER (target ORDER BY motif_logpval DESC, motif_start, motif_end, motif_strand) = 1
"""
