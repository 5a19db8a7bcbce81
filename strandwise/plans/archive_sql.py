"""DuckDB SQL for the results of :mod:`strandwise.plans.archive`.

The statistics are summed over each contingency table's full hypergeometric support using ``lgamma``.
Odds ratios and their confidence limits are found by bisection.
"""

from strandwise.plans.annotation_sql import HIT_COLUMNS, REGION_COLUMNS

_REGION_KEY = "(chrom, region_start, region_end, region_strand)"
_HIT_OR_NULL = ", ".join(
    f"if(motif_start >= 0, {name}, NULL) AS {name}" for name in HIT_COLUMNS.split(", ")
)

ARCHIVE = f"SELECT * REPLACE ({_HIT_OR_NULL}) FROM archived_region_hits"
EXPORTED_ARCHIVE = f"SELECT * EXCLUDE (group_label) FROM ({ARCHIVE})"


def region_counts_sql(
    region_hits: str,
    motif_key: str = "motif_id, motif_alt_id",
    hit_filter: str = "motif_id IS NOT NULL",
) -> str:
    """Return SQL that counts distinct regions per group and ``motif_key`` over the rows matching ``hit_filter``."""
    return f"""
WITH region_hits AS MATERIALIZED ({region_hits})
SELECT * FROM (SELECT comparison, grp, {motif_key}, count(DISTINCT {_REGION_KEY}) AS regions_with_motif
               FROM region_hits WHERE {hit_filter} GROUP BY ALL)
JOIN (SELECT comparison, grp, count(DISTINCT {_REGION_KEY}) AS group_regions FROM region_hits GROUP BY ALL)
USING (comparison, grp)
"""


def contingency_tables_sql(
    region_hits: str,
    motif_key: str = "motif_id, motif_alt_id",
    hit_filter: str = "motif_id IS NOT NULL",
) -> str:
    """Return SQL for the 2x2 contingency table of each comparison and ``motif_key`` present in both groups."""
    join_condition = " AND ".join(
        f"x.{name} IS NOT DISTINCT FROM y.{name}"
        for name in ["comparison", *motif_key.split(", ")]
    )
    return f"""
WITH counts AS MATERIALIZED ({region_counts_sql(region_hits, motif_key, hit_filter)})
SELECT x.* EXCLUDE (grp, regions_with_motif, group_regions),
       x.regions_with_motif AS condition_withmotif, x.group_regions - x.regions_with_motif AS condition_nomotif,
       y.regions_with_motif AS control_withmotif, y.group_regions - y.regions_with_motif AS control_nomotif
FROM counts AS x JOIN counts AS y ON {join_condition} AND x.grp = 'condition' AND y.grp = 'control'
"""


def _hypergeometric_support_sql(tables: str) -> str:
    return f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({tables})),
support AS MATERIALIZED (
    SELECT id, shift,
           lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1) - lgamma(a + b + c + d + 1)
           - lgamma(a + shift + 1) - lgamma(b - shift + 1) - lgamma(c - shift + 1) - lgamma(d + shift + 1) AS log_p
    FROM (SELECT id, condition_withmotif AS a, condition_nomotif AS b, control_withmotif AS c, control_nomotif AS d,
                 unnest(generate_series(-least(a, d), least(b, c))) AS shift
          FROM numbered))
"""


def fisher_tests_sql(tables: str, family_key: str = "comparison") -> str:
    """Return SQL that adds ``neg_log10_p`` and ``log10_fdr`` to ``tables``, with FDR correction per ``family_key``."""
    return f"""
WITH {_hypergeometric_support_sql(tables)},
pvalues AS (
    SELECT id, greatest(0, -(seen.log_p + ln(sum(exp(s.log_p - seen.log_p)))) / ln(10)) AS strength
    FROM support AS s JOIN (SELECT * FROM support WHERE shift = 0) AS seen USING (id)
    WHERE s.log_p <= seen.log_p + ln(1 + 1e-7) GROUP BY id, seen.log_p),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY {family_key} ORDER BY strength DESC) / count(*) OVER (PARTITION BY {family_key})
              AS share
    FROM numbered JOIN pvalues USING (id)),
adjusted AS (
    SELECT *, max(strength + log10(share)) OVER (PARTITION BY {family_key} ORDER BY share DESC) AS adjusted FROM ranked)
SELECT * EXCLUDE (id, strength, share, adjusted),
       if(strength < 1e-6, 0, strength) AS neg_log10_p, if(adjusted < 1e-6, 0, adjusted) AS log10_fdr
FROM adjusted
"""


def _odds_ratios_sql(tables: str) -> str:
    return f"""
WITH RECURSIVE {_hypergeometric_support_sql(tables)},
bisection(id, goal, log_odds, step) AS (
    SELECT id, unnest(['ratio', 'low', 'high']), 0::DOUBLE, 16::DOUBLE FROM numbered
    UNION ALL
    SELECT id, goal,
           log_odds - step * sign(CASE goal WHEN 'ratio' THEN sum(shift * weight)
                                            WHEN 'low' THEN sum(weight) FILTER (shift >= 0) / sum(weight) - 0.025
                                            ELSE 0.025 - sum(weight) FILTER (shift <= 0) / sum(weight) END),
           step / 2
    FROM (SELECT *, exp(log_p + shift * log_odds - max(log_p + shift * log_odds) OVER (PARTITION BY id, goal)) AS weight
          FROM bisection JOIN support USING (id) WHERE step > 1e-12)
    GROUP BY id, goal, log_odds, step),
roots AS (
    SELECT id, exp(arg_min(log_odds, step) FILTER (goal = 'ratio')) AS ratio,
           exp(arg_min(log_odds, step) FILTER (goal = 'low')) AS low,
           exp(arg_min(log_odds, step) FILTER (goal = 'high')) AS high
    FROM bisection GROUP BY id)
SELECT * EXCLUDE (id, ratio, low, high, lowest, highest),
       CASE WHEN lowest THEN 0 WHEN highest THEN 'inf'::DOUBLE ELSE ratio END AS odds_ratio,
       if(lowest, 0, low) AS odds_low, if(highest, 'inf'::DOUBLE, high) AS odds_high
FROM (SELECT *, least(condition_withmotif, control_nomotif) = 0 AS lowest,
             least(condition_nomotif, control_withmotif) = 0 AS highest
      FROM numbered JOIN roots USING (id))
"""


def _round_significant_sql(value: str, digits: int = 3) -> str:
    scale = f"pow(10, {digits - 1} - floor(log10(abs({value}))))"
    return f"CASE WHEN {value} = 0 OR isinf({value}) THEN {value} ELSE round_even({value} * {scale}, 0) / {scale} END"


def _log2_sql(ratio: str) -> str:
    return f"CASE WHEN {ratio} = 0 THEN '-inf'::DOUBLE WHEN abs(log2({ratio})) < 1e-6 THEN 0 ELSE log2({ratio}) END"


def enrichment_sql(region_hits: str) -> str:
    """Return SQL for each comparison's ranked, rounded enrichment results."""
    return f"""
SELECT comparison, motif_id, motif_alt_id, {_round_significant_sql("log10_fdr")} AS log10_fdr,
       {_round_significant_sql("effect")} AS log2_odds_ratio, {_round_significant_sql("low")} AS conf_low, {_round_significant_sql("high")} AS conf_high,
       condition_withmotif, condition_nomotif, {_round_significant_sql("condition_share")} AS condition_fraction,
       control_withmotif, control_nomotif, {_round_significant_sql("control_share")} AS control_fraction,
       row_number() OVER (PARTITION BY comparison ORDER BY {_round_significant_sql("neg_log10_p", 9)} DESC,
           {_round_significant_sql("odds_ratio", 9)} DESC, condition_withmotif DESC, motif_id, motif_alt_id NULLS FIRST) AS motif_rank
FROM (SELECT *, {_log2_sql("odds_ratio")} AS effect, {_log2_sql("odds_low")} AS low, {_log2_sql("odds_high")} AS high,
             condition_withmotif / (condition_withmotif + condition_nomotif) AS condition_share,
             control_withmotif / (control_withmotif + control_nomotif) AS control_share
      FROM ({_odds_ratios_sql(fisher_tests_sql(contingency_tables_sql(region_hits)))}))
"""


REGION_COUNTS = region_counts_sql(ARCHIVE)
CONTINGENCY_TABLES = contingency_tables_sql(ARCHIVE)
FISHER_TESTS = fisher_tests_sql(CONTINGENCY_TABLES)
ODDS_RATIOS = f"""
SELECT comparison, motif_id, motif_alt_id, odds_ratio, odds_low, odds_high FROM ({_odds_ratios_sql(CONTINGENCY_TABLES)})
"""
ARCHIVE_ENRICHMENT = enrichment_sql(ARCHIVE)

VOLCANO_CALLS = f"""
WITH labels AS (SELECT DISTINCT comparison, grp, group_label FROM archived_region_hits)
SELECT comparison, motif_id, motif_alt_id, coalesce(motif_alt_id, motif_id) AS motif_label, log10_fdr, log2_odds_ratio,
       CASE WHEN log10_fdr <= 2 THEN 'not_significant' WHEN log2_odds_ratio < 0 THEN 'depleted' ELSE 'enriched' END
           AS verdict,
       x.group_label AS condition_label, y.group_label AS control_label
FROM ({ARCHIVE_ENRICHMENT}) JOIN labels AS x USING (comparison) JOIN labels AS y USING (comparison)
WHERE x.grp = 'condition' AND y.grp = 'control'
"""

MOTIF_RECURRENCE = f"""
SELECT motif_id, motif_alt_id, count(verdict) AS tested_in, count(*) FILTER (verdict = 'enriched') AS enriched_in,
       count(*) FILTER (verdict = 'depleted') AS depleted_in, max(log10_fdr) FILTER (verdict IS NULL) AS best_log10_fdr
FROM (({VOLCANO_CALLS}) UNION ALL BY NAME ({FISHER_TESTS})) GROUP BY ALL
"""

_REGIONS = f"""
SELECT {REGION_COLUMNS}, group_label, max(region_score) AS region_score, count(motif_start) AS hit_rows
FROM ({ARCHIVE}) GROUP BY ALL
"""

REGION_TOTALS = f"""
SELECT comparison, grp, count(*) AS region_count, count(*) FILTER (hit_rows = 0) AS regions_without_hit,
       sum(region_end - region_start)::BIGINT AS total_bases
FROM ({_REGIONS}) GROUP BY ALL
"""

REGIONS_BY_SCORE = f"""
SELECT *, row_number() OVER (PARTITION BY comparison
              ORDER BY grp = 'control', region_score NULLS LAST, chrom, region_start, region_end, region_strand)
          AS region_index
FROM ({_REGIONS})
"""

SINGLE_GROUP_MOTIFS = f"""
WITH counts AS ({REGION_COUNTS})
SELECT c.comparison, motif_id, motif_alt_id, c.grp, regions_with_motif, group_regions,
       regions_with_motif / group_regions AS motif_fraction, coalesce(region_count, 0) AS other_group_regions
FROM counts AS c LEFT JOIN ({REGION_TOTALS}) AS t ON t.comparison = c.comparison AND t.grp != c.grp
WHERE NOT EXISTS (FROM counts AS o WHERE o.comparison = c.comparison AND o.grp != c.grp AND o.motif_id = c.motif_id
                                     AND o.motif_alt_id IS NOT DISTINCT FROM c.motif_alt_id)
"""

RELATIVE_POSITIONS = f"""
SELECT {REGION_COLUMNS}, motif_id, motif_logpval,
       if(region_strand = '+', region_start - motif_start, motif_start - region_end) AS rel_start,
       if(region_strand = '+', region_start - motif_end, motif_end - region_end) AS rel_end
FROM ({ARCHIVE})
"""

POSITION_DENSITY = f"""
SELECT * REPLACE (if(density < 1e-9, 0, density) AS density)
FROM (SELECT comparison, grp, motif_id, grid_pos::INT AS grid_pos, count(*) AS hit_rows,
             avg(exp(-pow(grid_pos - (rel_start + rel_end) / 2, 2) / 32)) / sqrt(32 * pi()) AS density
      FROM ({RELATIVE_POSITIONS}), generate_series(-200, 0, 4) AS grid(grid_pos)
      WHERE motif_id IS NOT NULL GROUP BY ALL)
"""

_TABLES_BY_THRESHOLD = contingency_tables_sql(
    f"SELECT *, unnest([3.5, 4, 5]::DOUBLE[]) AS min_logpval FROM ({ARCHIVE})",
    "min_logpval, motif_id, motif_alt_id",
    "motif_logpval >= min_logpval",
)
THRESHOLD_SWEEP = f"""
SELECT min_logpval, * EXCLUDE (min_logpval, neg_log10_p)
FROM ({fisher_tests_sql(_TABLES_BY_THRESHOLD, "comparison, min_logpval")})
"""

_TABLES_BY_ORIENTATION = contingency_tables_sql(
    f"SELECT *, if(motif_strand = region_strand, 'sense', 'antisense') AS orientation FROM ({ARCHIVE})",
    "motif_id, motif_alt_id, orientation",
)
ORIENTATION_TESTS = (
    f"SELECT * EXCLUDE (neg_log10_p) FROM ({fisher_tests_sql(_TABLES_BY_ORIENTATION)})"
)

_ROUND_TRIPPED_ARCHIVE = f"SELECT * REPLACE (nullif(nullif(motif_alt_id, ''), 'NA') AS motif_alt_id) FROM ({ARCHIVE})"

LABELLED_ENRICHMENT = f"""
WITH labels AS (SELECT DISTINCT comparison, grp, group_label FROM archived_region_hits)
SELECT e.*, coalesce(motif_alt_id, motif_id) AS motif_label,
       CASE WHEN log10_fdr <= 2 THEN 'not_significant' WHEN log2_odds_ratio < 0 THEN 'depleted' ELSE 'enriched' END
           AS verdict,
       x.group_label AS condition_label, y.group_label AS control_label
FROM ({enrichment_sql(_ROUND_TRIPPED_ARCHIVE)}) AS e JOIN labels AS x USING (comparison) JOIN labels AS y USING (comparison)
WHERE x.grp = 'condition' AND y.grp = 'control'
"""

PREFERRED_DISTANCES = f"""
WITH hits AS MATERIALIZED (
    SELECT *, if(region_strand = '+', region_end - motif_end, motif_start - region_start) AS distance,
           region_end - region_start - (motif_end - motif_start) + 1 AS places
    FROM (SELECT DISTINCT {REGION_COLUMNS}, motif_id, motif_start, motif_end FROM archived_region_hits WHERE motif_start >= 0)),
windows AS (
    SELECT DISTINCT comparison, grp, motif_id, 5 * (distance // 5 - unnest(range(4))) AS window_start FROM hits),
counted AS (
    SELECT comparison, grp, motif_id, count(*) AS hit_count, window_start,
           count(*) FILTER (distance - window_start BETWEEN 0 AND 19) AS window_hits,
           sum(greatest(0, least(20, places - window_start)) / places) AS expected_hits
    FROM windows JOIN hits USING (comparison, grp, motif_id) WHERE window_start >= 0 GROUP BY ALL),
scored AS (
    SELECT * EXCLUDE (excess), if(window_hits > expected_hits AND excess >= 1e-6, excess, 0) AS bias_score
    FROM (SELECT *, window_hits * ln(window_hits / expected_hits) - window_hits + expected_hits AS excess FROM counted))
SELECT * FROM (FROM scored QUALIFY bias_score >= max(bias_score) OVER (PARTITION BY comparison, grp, motif_id) - 1e-6)
QUALIFY window_start = min(window_start) OVER (PARTITION BY comparison, grp, motif_id)
"""
