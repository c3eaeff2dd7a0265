"""DuckDB reference queries for the parts of the corpus queries expressible in SQL. Tests compare results with these."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(source: str, width: int) -> str:
    """Build SQL for each word's 0-based position in ``source`` and the n-gram of up to ``width`` words starting there."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(width)
    )
    return f"""
    SELECT doc_id, place, n_words, concat_ws(' ', {lead_exprs}) AS run
    FROM (SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM {source})
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"""


NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_word_windows_sql("texts", 5)}) WHERE place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS far FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = far
)
SELECT doc_id, n_shingles, min(far) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN run || ' ' LIKE 'cc by %' THEN 'cc-by'
        WHEN run = 'general public license' THEN 'gpl'
        WHEN run = 'all rights reserved' THEN 'reserved' END AS label
    FROM ({_word_windows_sql("texts", 3)}) WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

TEXT_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place FROM ({_word_windows_sql("texts", 5)})
    WHERE place <= n_words - 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
    FROM sources WINDOW capped AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(per_weight) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
