"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

_SPACE = r"[\x20\x09-\x0D]"
_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

EXACT_DUPLICATES = f"""
WITH squeezed AS (
    SELECT doc_id, length({_TEXT}) AS code_points,
           regexp_replace({_TEXT}, '{_SPACE}', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM squeezed"""

REPEATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g'),
                        '{_LETTERS.upper()}', '{_LETTERS}') AS line_key
    FROM lines
),
judged AS (
    SELECT *,
           length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
           if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first_id = page_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, coalesce(url, 'about:blank') AS url
FROM payloads"""

# The columns of document_quality that do not depend on the language references.
BASE_QUALITY_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, {_TEXT} AS body, {_WORDS} AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along
        AS triple
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS in_repeats
    FROM repeated, range(3) shifts (shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '{_SPACE}', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""
