"""DuckDB reference queries for the reports in :mod:`strandwise.llm.jobs`, written for clarity rather than scale."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT urls.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1) best ON true
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
phrases AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT *, unnest(range(first, first + width)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

REPEATED_LINES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM docs),
keyed AS (
    SELECT *, {_LOWER_SQL.format(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

QUALITY_COUNTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS phrase
    FROM (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs)),
repeated AS (SELECT * FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT member) AS n
    FROM (SELECT row_no, unnest(range(place - 4, place + 1)) AS member FROM repeated) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

# Bitwise CRC-32 using the standard polynomial 0xEDB88320.
_CRC32_SQL = """xor(4294967295, list_reduce(
    [4294967295] || [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(encode(word)), '..')],
    lambda crc, byte: list_reduce(
        [xor(crc, byte)] || range(8), lambda rest, step: xor(rest >> 1, (rest & 1) * 3988292384))))"""

IMPORTANCE_SAMPLE = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
uses AS (SELECT row_no, unnest(words) AS word FROM docs UNION ALL SELECT NULL, unnest({_WORDS_SQL}) FROM benchmark),
buckets AS MATERIALIZED (SELECT word, {_CRC32_SQL} % 10000 AS bucket FROM (SELECT DISTINCT word FROM uses)),
features AS MATERIALIZED (SELECT row_no, bucket FROM uses JOIN buckets USING (word)),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count(row_no) AS s, count(*) - s AS t FROM features GROUP BY bucket)),
weights AS (SELECT row_no, sum(gain) AS total FROM features JOIN gains USING (bucket) GROUP BY row_no),
scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(total, 0)::BIGINT AS weight,
           ('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT::DOUBLE AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score
    FROM docs LEFT JOIN weights USING (row_no)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place,
           count(*) FILTER (n_features >= 20) OVER () AS eligible
    FROM scored)
SELECT doc_id, n_features, weight, score, if(n_features >= 20 AND place <= 10 * eligible // 100, place, NULL) AS rank
FROM placed
"""
