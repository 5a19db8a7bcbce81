"""DuckDB SQL for the results of :mod:`strandwise.plans.ingest`."""

from strandwise.plans.scanning_sql import BACKGROUND, CATALOG_WITH_MATRICES

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

FASTA_CHUNKS = r"""
WITH owned AS (
    SELECT *, max(if(line_text ^@ '>', line_no, NULL)) OVER (PARTITION BY file_path ORDER BY line_no) AS header_no
    FROM fasta_lines),
records AS (
    SELECT file_path, header_no,
           regexp_extract(arg_min(line_text, line_no), '^>([^ \t\r]*)', 1) AS chrom,
           string_agg(if(line_no = header_no, '', regexp_replace(line_text, '[ \t\r]', '', 'g')), ''
                      ORDER BY line_no) AS letters
    FROM owned WHERE header_no IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT chrom, regexp_extract_all(letters, '(?s).{1,1000}') AS chunks FROM records WHERE chrom != ''
    QUALIFY row_number() OVER (PARTITION BY chrom ORDER BY file_path, header_no) = 1)
SELECT chrom, (generate_subscripts(chunks, 1) - 1) * 1000 AS chunk_start, unnest(chunks) AS seq FROM kept
"""

FASTA_INDEX = r"""
WITH placed AS (
    SELECT *, strlen(line_text) + 1 AS bytes, (sum(strlen(line_text) + 1) OVER so_far)::BIGINT - bytes AS line_start,
           max(if(line_text ^@ '>', line_no, NULL)) OVER so_far AS header_no,
           length(regexp_replace(line_text, '[ \t\r]', '', 'g')) AS bases
    FROM fasta_lines WINDOW so_far AS (PARTITION BY file_path ORDER BY line_no)),
kept AS (
    SELECT file_path, header_no, regexp_extract(line_text, '^>([^ \t\r]*)', 1) AS chrom FROM placed
    WHERE line_no = header_no AND chrom != ''
    QUALIFY row_number() OVER (PARTITION BY chrom ORDER BY file_path, header_no) = 1),
lines AS (SELECT * FROM placed JOIN kept USING (file_path, header_no) WHERE line_no > header_no AND bases > 0),
records AS (
    SELECT chrom, file_path, sum(bases)::BIGINT AS chrom_size, min(line_start) AS byte_offset,
           max(line_start + bytes) AS byte_end, arg_min(bases, line_no) AS line_bases,
           arg_min(bytes, line_no) AS line_bytes
    FROM lines GROUP BY ALL),
letters AS (
    SELECT chrom, letter, place, row_number() OVER (PARTITION BY chrom ORDER BY place) - 1 AS i
    FROM (SELECT chrom, unnest(signs) AS letter, line_start + generate_subscripts(signs, 1) - 1 AS place
          FROM (SELECT *, regexp_extract_all(line_text, '(?s).') AS signs FROM lines))
    WHERE letter NOT IN (' ', chr(9), chr(13)))
SELECT records.*,
       bool_and(strlen(letter) = 1 AND place = byte_offset + i // line_bases * line_bytes + i % line_bases)
           AS evenly_wrapped
FROM records JOIN letters USING (chrom) GROUP BY ALL
"""

MOTIF_FILE_ROWS = rf"""
WITH lines AS (
    SELECT db_path, line_no, line, regexp_extract_all(line, '[^ \t\r]+') AS words
    FROM (SELECT db_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
          FROM (SELECT db_path, string_split(file_text, chr(10)) AS parts FROM meme_files))),
numbered AS (
    SELECT *, count(*) FILTER (words[1] = 'MOTIF') OVER (PARTITION BY db_path ORDER BY line_no) AS motif_no,
           len(words) = 4 AND list_bool_and([regexp_full_match(word, '{_NUMBER}') FOR word IN words]) AS is_row,
           line ^@ 'letter-probability matrix' AS is_header
    FROM lines WHERE len(words) > 0),
entries AS (
    SELECT db_path, motif_no, arg_min(words, line_no) AS names, min(line_no) FILTER (is_header) AS header_no,
           arg_min(line, line_no) FILTER (is_header) AS header
    FROM numbered WHERE motif_no > 0 GROUP BY ALL),
cells AS (
    SELECT db_path, motif_no, names, TRY_CAST(words AS DOUBLE[]) AS p, row_number() OVER below AS motif_pos,
           TRY_CAST(regexp_extract(header, '\bw=[ \t\r]*({_NUMBER})', 1) AS DOUBLE) AS stated_width,
           TRY_CAST(regexp_extract(header, '\bnsites=[ \t\r]*({_NUMBER})', 1) AS DOUBLE) AS nsites
    FROM numbered JOIN entries USING (db_path, motif_no) WHERE line_no > header_no
    WINDOW below AS (PARTITION BY db_path, motif_no ORDER BY line_no)
    QUALIFY bool_and(is_row) OVER below)
SELECT db_path, motif_no, motif_pos::INT AS motif_pos, names[2] AS motif_id, names[3] AS motif_alt_id, nsites,
       p[1] AS prob_a, p[2] AS prob_c, p[3] AS prob_g, p[4] AS prob_t
FROM cells WHERE len(names) > 1 AND coalesce(nsites, 1) > 0
WINDOW entry AS (PARTITION BY db_path, motif_no)
QUALIFY bool_and(list_min(p) >= 0 AND list_max(p) <= 1) OVER entry
    AND coalesce(stated_width = count(*) OVER entry, true)
"""

_BED_FIELDS = r"""
SELECT *, CASE WHEN len(f) < 6 THEN 'too_few_fields'
               WHEN f[1] = '' THEN 'empty_chrom'
               WHEN NOT regexp_full_match(f[2] || ',' || f[3], '[0-9]{1,18},[0-9]{1,18}') THEN 'bad_coordinate'
               WHEN TRY_CAST(f[3] AS BIGINT) < TRY_CAST(f[2] AS BIGINT) THEN 'end_before_start' END AS reason
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS line, string_split(line, chr(9)) AS f FROM bed_lines)
WHERE regexp_matches(line, '[^ \t]') AND NOT line ^@ '#'
  AND regexp_extract(line, '^[^ \t]*') NOT IN ('track', 'browser')
"""

PARSED_REGIONS = f"""
SELECT file_path, f[1] AS chrom, f[2]::BIGINT AS region_start, f[3]::BIGINT AS region_end,
       nullif(f[4], '') AS region_id,
       if(regexp_full_match(f[5], '{_NUMBER}') AND isfinite(TRY_CAST(f[5] AS DOUBLE)), TRY_CAST(f[5] AS DOUBLE), NULL)
           AS region_score,
       nullif(f[6], '') AS region_strand
FROM ({_BED_FIELDS}) WHERE reason IS NULL
"""

REJECTED_LINES = f"SELECT file_path, line_no, line_text, reason FROM ({_BED_FIELDS}) WHERE reason IS NOT NULL"

# CTEs that expose the parsed text inputs under the same names as the typed tables.
PARSED_TABLES = f"""
WITH genome AS MATERIALIZED ({FASTA_CHUNKS}),
regions AS MATERIALIZED ({PARSED_REGIONS}),
motifs AS MATERIALIZED (
    SELECT db_path, motif_no, motif_id, motif_alt_id, nsites,
           list([prob_a, prob_c, prob_g, prob_t] ORDER BY motif_pos) AS probs
    FROM ({MOTIF_FILE_ROWS}) GROUP BY ALL)
"""

MOTIF_DATABASE = f"""
{PARSED_TABLES}, background AS ({BACKGROUND})
SELECT motif_id, motif_pos::INT AS motif_pos, motif_alt_id, width, nsites,
       p[1] AS prob_a, p[2] AS prob_c, p[3] AS prob_g, p[4] AS prob_t,
       (SELECT freq FROM background WHERE base = 'A') AS background_at,
       (SELECT freq FROM background WHERE base = 'C') AS background_cg
FROM (SELECT *, generate_subscripts(probs, 1) AS motif_pos, unnest(probs) AS p FROM ({CATALOG_WITH_MATRICES}))
"""
