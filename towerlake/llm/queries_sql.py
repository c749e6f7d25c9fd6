"""DuckDB reference SQL for corpus queries whose results or base columns are expressible in SQL."""

from towerlake.llm.queries import URL_RULES
from towerlake.llm.url_filter import BLOCKED_WORDS

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, {_WORD})) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward
        AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twice AS (
    FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM twice, range(3) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum(list_transform(words, lambda w: length(w))), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER}), {_WORD}) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY 1
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b
        ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM links GROUP BY 1) USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(ruling, suffix, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_min(list_intersect(regexp_extract_all(host, '[a-z]+'), {BLOCKED_WORDS})) AS word
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule,
    coalesce(ruling, if(word IS NULL, 'allow', 'block')) AS verdict, word AS blocked_word
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), {_ALPHANUMERIC}) AS w
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all(translate(text, {_LOWER}), {_ALPHANUMERIC}) AS w,
        least(len(w), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item, width, unnest(range(len(w) - width + 1)) AS place, w FROM items WHERE len(w) > 0
), placed AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM docs
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS w
    FROM placed
), phrases AS (
    SELECT doc_id, place, w[1:width] AS phrase FROM onward, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words, list_sort(list_distinct(list(item))) AS ids
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM phrases
        JOIN (SELECT item, width, w[place + 1:place + width] AS phrase FROM windows) USING (phrase)
    ) GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(words, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
