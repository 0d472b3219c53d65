"""DuckDB SQL implementations of two corpus queries. Both assume unique document ids."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _explode_with_position(words_expr: str) -> str:
    return f"""(SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM (SELECT doc_id, {words_expr} AS words FROM documents))"""


REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS length
    FROM {_explode_with_position(_WORDS)}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT doc_id, place, word,
           length = 20 AND rank() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS seen
    FROM windows),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

CONTAMINATION = f"""
WITH words AS {_explode_with_position(_TERMS)},
passages AS (
    SELECT *, string_agg(word || ' ', '') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
windows AS (
    SELECT item_id::VARCHAR AS item, words[start] AS word, least(len(words), 13) AS length,
           array_to_string(words[start:start + 12], ' ') || ' ' AS wanted
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS start
          FROM (SELECT item_id, {_TERMS} AS words FROM benchmark))),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(place, place + length)) AS hit
          FROM passages JOIN windows USING (word) WHERE starts_with(content, wanted))
    GROUP BY doc_id)
SELECT doc_id, len({_TERMS}) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""
