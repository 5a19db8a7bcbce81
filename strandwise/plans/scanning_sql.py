"""DuckDB SQL for the results of :mod:`strandwise.plans.scanning`."""

CHROM_SIZES = """
SELECT chrom, max(chunk_start + length(seq)) AS chrom_size,
       sum(length(regexp_replace(seq, '[^ACGTacgt]', '', 'g')))::BIGINT AS known_bases
FROM genome GROUP BY chrom
"""

BACKGROUND = """
WITH counts AS (
    SELECT base, (SELECT coalesce(sum(length(seq) - length(replace(upper(seq), base, ''))), 0) FROM genome) AS n
    FROM unnest(['A', 'C', 'G', 'T']) AS bases(base))
SELECT base, n::BIGINT AS base_count,
       (sum(n) OVER (PARTITION BY base IN ('A', 'T')) / 2 + 0.025) / (sum(n::DOUBLE) OVER () + 0.1) AS freq
FROM counts
"""

CATALOG_WITH_MATRICES = """
SELECT translate(m.motif_id, '/&{}', '__[]') AS motif_id, translate(motif_alt_id, '/&{}', '__[]') AS motif_alt_id,
       db_path, len(probs)::INT AS width, coalesce(nsites, 20) AS nsites, count(*) OVER same AS entry_count,
       count(DISTINCT probs) OVER same > 1 AS conflicting, probs
FROM motifs AS m
WINDOW same AS (PARTITION BY translate(m.motif_id, '/&{}', '__[]'))
QUALIFY row_number() OVER (same ORDER BY db_path, motif_no) = 1
"""

MOTIF_CATALOG = f"SELECT * EXCLUDE (probs) FROM ({CATALOG_WITH_MATRICES})"

SCORE_MATRICES = f"""
WITH cells AS (
    SELECT motif_id, nsites, motif_pos, unnest(['A', 'C', 'G', 'T']) AS base, unnest(row) AS p
    FROM (SELECT *, generate_subscripts(probs, 1) AS motif_pos, unnest(probs) AS row FROM ({CATALOG_WITH_MATRICES}))),
odds AS (
    SELECT *, log2((p * nsites + 0.1 * freq) / (nsites + 0.1) / freq) AS log_odds
    FROM cells JOIN ({BACKGROUND}) USING (base)),
ranged AS (
    SELECT *, floor(min(log_odds) OVER motif) AS low, max(log_odds) OVER motif AS high
    FROM odds WINDOW motif AS (PARTITION BY motif_id))
SELECT motif_id, motif_pos::INT AS motif_pos, base, log_odds, if(low = high, low - 1, low)::INT AS score_offset,
       floor(100 / (high - score_offset))::INT AS score_scale,
       floor((log_odds - score_offset) * score_scale + 0.5)::INT AS score
FROM ranged
"""

SCORE_PVALUES = f"""
WITH RECURSIVE cells AS MATERIALIZED (SELECT * FROM ({SCORE_MATRICES}) JOIN ({BACKGROUND}) USING (base)),
prefixes(motif_id, done, total, mass) AS (
    SELECT DISTINCT motif_id, 0, 0, 1::DOUBLE FROM cells
    UNION ALL
    SELECT p.motif_id, motif_pos, total + score, sum(mass * freq)
    FROM prefixes AS p JOIN cells AS c ON c.motif_id = p.motif_id AND motif_pos = done + 1 GROUP BY ALL)
SELECT motif_id, total AS total_score,
       least(1, sum(mass) OVER (PARTITION BY motif_id ORDER BY total DESC)) AS pvalue, pvalue <= 0.0006 AS passes
FROM (SELECT * FROM prefixes QUALIFY done = max(done) OVER (PARTITION BY motif_id))
"""

# One row per stored position, with its base in uppercase.
GENOME_BASES = """
SELECT chrom, chunk_start + generate_subscripts(letters, 1) - 1 AS pos, unnest(letters) AS letter
FROM (SELECT *, string_split(upper(seq), '') AS letters FROM genome)
"""

# A repeat is a run of positions whose base matches the base one period later, with only known bases in between.
REPEAT_MASKS = f"""
WITH known AS MATERIALIZED (
    SELECT *, pos - row_number() OVER (PARTITION BY chrom ORDER BY pos) AS stretch
    FROM ({GENOME_BASES}) WHERE letter IN ('A', 'C', 'G', 'T')),
recurring AS (
    SELECT chrom, period, pos, pos - row_number() OVER (PARTITION BY chrom, period ORDER BY pos) AS run
    FROM (SELECT chrom, stretch, letter, pos - period AS pos, period FROM known, range(1, 7) AS periods(period))
    JOIN known USING (chrom, stretch, letter, pos)),
masked AS (
    SELECT chrom, pos, min(period) AS period, pos - row_number() OVER (PARTITION BY chrom ORDER BY pos) AS run
    FROM (SELECT chrom, period, unnest(range(min(pos), max(pos) + period + 1)) AS pos
          FROM recurring GROUP BY chrom, period, run HAVING count(*) + period >= greatest(12, 3 * period))
    GROUP BY chrom, pos)
SELECT chrom, min(pos) AS mask_start, max(pos) + 1 AS mask_end, min(period)::INT AS least_period
FROM masked GROUP BY chrom, run
"""

# Maximal contiguous runs of known bases (A, C, G, T), merged across chunk boundaries.
KNOWN_BASE_RUNS = f"""
SELECT chrom, min(pos) AS run_start, string_agg(letter, '' ORDER BY pos) AS letters
FROM (SELECT *, pos - row_number() OVER (PARTITION BY chrom ORDER BY pos) AS run
      FROM ({GENOME_BASES}) WHERE letter IN ('A', 'C', 'G', 'T'))
GROUP BY chrom, run
"""


def _lookahead_sql(length_sql: str) -> str:
    """Build SQL that selects up to ``length_sql`` bases starting at each position in a run of known bases."""
    return f"""
SELECT chrom, run_start + block + i AS pos, substr(text, i + 1, reach) AS ahead
FROM (SELECT chrom, run_start, block, reach, substr(letters, block + 1, 256 + reach) AS text,
             unnest(range(least(256, strlen(letters) - block))) AS i
      FROM (SELECT *, {length_sql} AS reach, unnest(range(0, strlen(letters), 256)) AS block FROM ({KNOWN_BASE_RUNS})))
"""


def _matches_sql(strands: str, motif_filter: str = "true") -> str:
    """Build SQL that matches motifs one base at a time, pruning windows that can no longer reach the threshold."""
    return f"""
WITH RECURSIVE catalog AS MATERIALIZED (SELECT * FROM ({MOTIF_CATALOG}) WHERE {motif_filter}),
passing AS MATERIALIZED (SELECT * FROM ({SCORE_PVALUES}) WHERE passes),
searches AS MATERIALIZED (
    SELECT row_number() OVER () AS search, * FROM catalog
    JOIN (SELECT motif_id, max(total_score) AS top, top - min(total_score) AS slack FROM passing GROUP BY motif_id)
    USING (motif_id), unnest({strands}) AS strands(strand)),
losses AS MATERIALIZED (
    SELECT search, if(strand = '+', motif_pos, width + 1 - motif_pos) AS step,
           if(strand = '+', base, translate(base, 'ACGT', 'TGCA')) AS letter,
           max(score) OVER (PARTITION BY search, motif_pos) - score AS loss
    FROM ({SCORE_MATRICES}) JOIN searches USING (motif_id)),
openings(search, word, slack) AS (
    SELECT search, '', slack FROM searches
    UNION ALL
    SELECT o.search, word || letter, slack - loss
    FROM openings AS o JOIN losses AS l ON l.search = o.search AND step = length(word) + 1
    WHERE loss <= slack AND step <= 8),
places AS MATERIALIZED ({_lookahead_sql("(SELECT max(width) FROM catalog)")}),
windows(search, chrom, pos, ahead, done, slack) AS (
    SELECT search, chrom, pos, ahead, length(word), o.slack
    FROM (SELECT *, left(ahead, size) AS word FROM places, (SELECT DISTINCT least(width, 8) AS size FROM searches)
          WHERE length(ahead) >= size)
    JOIN (SELECT o.* FROM openings AS o JOIN searches USING (search) WHERE length(word) = least(width, 8)) AS o
    USING (word)
    UNION ALL
    SELECT w.search, chrom, pos, ahead, step, slack - loss
    FROM windows AS w JOIN losses AS l ON l.search = w.search AND step = done + 1 AND letter = ahead[done + 1]
    WHERE loss <= slack)
SELECT motif_id, motif_alt_id, chrom, pos + 1 AS first_base, pos + width AS last_base, strand, total_score, pvalue,
       if(strand = '+', left(ahead, width), reverse(translate(left(ahead, width), 'ACGT', 'TGCA'))) AS match_sequence
FROM (SELECT *, top - searches.slack + windows.slack AS total_score
      FROM windows JOIN searches USING (search) WHERE done = width)
JOIN passing USING (motif_id, total_score)
"""


def _hits(strands: str) -> str:
    return f"""
SELECT chrom AS motif_chrom, first_base - 1 AS motif_start, last_base AS motif_end, motif_id,
       -log10(pvalue) AS motif_logpval, strand AS motif_strand, motif_alt_id, match_sequence
FROM ({_matches_sql(strands)})
"""


FORWARD_HITS = _hits("['+']")
HITS_ON_BOTH_STRANDS = _hits("['+', '-']")
SELECTED_MATCHES = _matches_sql(
    "['+', '-']",
    "motif_id IN ('KV0002.2', 'KV0003.3_b', 'KV_mirror', 'KV_wide', 'KV_absent')",
)

HITS_WITH_NEW_DATABASE = f"""
SELECT *, motif_id NOT IN (SELECT motif_id FROM ({MOTIF_CATALOG}) WHERE db_path < (SELECT max(db_path) FROM motifs))
          AS newly_added
FROM ({FORWARD_HITS})
"""

SCAN_SUMMARY = f"""
SELECT motif_id, count(motif_start) AS hit_count, count(DISTINCT motif_chrom) AS chrom_count,
       max(motif_logpval) AS best_logpval, avg(motif_logpval) AS mean_logpval
FROM ({MOTIF_CATALOG}) LEFT JOIN ({FORWARD_HITS}) USING (motif_id) GROUP BY motif_id
"""

HIT_QVALUES = f"""
WITH windows AS (
    SELECT motif_id, sum(greatest(0, size - width + 1))::BIGINT AS windows_scored
    FROM ({MOTIF_CATALOG}), (SELECT length(letters) AS size FROM ({KNOWN_BASE_RUNS})) GROUP BY motif_id),
levels AS (
    SELECT motif_id, total_score, pvalue, windows_scored,
           (sum(count(*)) OVER (PARTITION BY motif_id ORDER BY total_score DESC))::BIGINT AS hits_at_least,
           pvalue * windows_scored AS expected_hits
    FROM ({_matches_sql("['+']")}) JOIN windows USING (motif_id) GROUP BY motif_id, total_score, pvalue, windows_scored)
SELECT *, (SELECT least(1, min(o.expected_hits / o.hits_at_least)) FROM levels AS o
           WHERE o.motif_id = l.motif_id AND o.total_score <= l.total_score) AS qvalue
FROM levels AS l
"""

WORD_FREQUENCIES = f"""
WITH RECURSIVE words(word) AS (
    SELECT '' UNION ALL
    SELECT word || unnest(['A', 'C', 'G', 'T']) FROM words WHERE length(word) < 6),
found AS (
    SELECT word, count(*) AS n
    FROM (SELECT left(ahead, unnest(generate_series(1, length(ahead)))) AS word FROM ({_lookahead_sql("6")}))
    GROUP BY word),
counts AS (SELECT word, coalesce(n, 0) AS n FROM words LEFT JOIN found USING (word) WHERE word != '')
SELECT w.word, w.n AS word_count,
       ((w.n + r.n) / 2 + 0.1 / pow(4, length(w.word)))
           / (sum(w.n::DOUBLE) OVER (PARTITION BY length(w.word)) + 0.1) AS freq
FROM counts AS w JOIN counts AS r ON r.word = reverse(translate(w.word, 'ACGT', 'TGCA'))
"""
