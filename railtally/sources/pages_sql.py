"""Parsing and validation of raw API response pages in DuckDB SQL."""

from railtally.schemas import PLAN_FIELDS, STOP_FIELDS

_PAGES = r"""(
    SELECT *,
           CASE json_type(answer, '$.response.body.items.item')
                WHEN 'ARRAY' THEN list_filter(json_extract(answer, '$.response.body.items.item[*]'),
                                              lambda item: json_type(item) = 'OBJECT')
                WHEN 'OBJECT' THEN [json_extract(answer, '$.response.body.items.item')]
                ELSE [] END AS items,
           TRY_CAST(regexp_extract(answer ->> '$.response.body.totalCount', '^[+-]?\d+$') AS BIGINT)
               AS total_count
    FROM (SELECT DISTINCT ON (scan_id, page_no) *,
                 CASE WHEN json_valid(body) THEN
                 CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS answer
          FROM response_pages))"""


def _validated_pages_sql(limit_predicate: str) -> str:
    return f"""(
    SELECT *, page_no >= 1 AND {limit_predicate} AND len(items) > 0
              AND count(*) FILTER (page_no >= 1 AND len(items) > 0 AND so_far < total_count)
                  OVER (PARTITION BY scan_id ORDER BY page_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = page_no - 1 AS accepted
    FROM (SELECT *, sum(len(items)) FILTER (page_no >= 1)
                    OVER (PARTITION BY scan_id ORDER BY page_no) AS so_far FROM {_PAGES}))"""


def _page_items_sql(validated_pages: str) -> str:
    return f"""(
    SELECT * EXCLUDE (body, answer, items), unnest(items) AS item,
           generate_subscripts(items, 1)::INT AS item_no
    FROM {validated_pages} WHERE accepted)"""


def _fields_sql(names: tuple[str, ...]) -> str:
    return ", ".join(f"item ->> '{name}' AS {name}" for name in names)


def _stop_rows_sql(validated_pages: str) -> str:
    return f"""
SELECT scan_id, page_no, item_no,
       row_number() OVER (PARTITION BY scan_id ORDER BY page_no, item_no) AS src_seq,
       run_ymd, trn_no, {_fields_sql(STOP_FIELDS)}
FROM {_page_items_sql(validated_pages)} WHERE endpoint = 'stops'
"""


_VALIDATED_PAGES = _validated_pages_sql("page_no <= 10")

PAGE_OUTCOMES = f"""
SELECT scan_id, page_no, endpoint, run_ymd,
       CASE WHEN body IS NULL THEN 'failed' WHEN answer IS NULL THEN 'not_json'
            WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       len(items)::INT AS item_count, total_count,
       CASE WHEN len(items) = 0
            THEN coalesce(answer ->> '$.response.header.resultMsg', '알수없음') END AS reject_msg
FROM {_PAGES}
"""

SCAN_COMPLETENESS = f"""
SELECT *, coalesce(item_count >= total_count, false) AS complete
FROM (SELECT scan_id, count(*)::INT AS pages_landed,
             (count(*) FILTER (accepted))::INT AS pages_accepted,
             coalesce(sum(len(items)) FILTER (accepted), 0)::BIGINT AS item_count,
             last(total_count ORDER BY page_no) FILTER (accepted OR page_no = 1) AS total_count
      FROM {_VALIDATED_PAGES} GROUP BY scan_id)
"""

PLAN_SCAN_ROWS = f"""
SELECT scan_id, page_no, item_no, {_fields_sql(PLAN_FIELDS)}, complete
FROM {_page_items_sql(_VALIDATED_PAGES)} JOIN ({SCAN_COMPLETENESS}) USING (scan_id) WHERE endpoint = 'plan'
"""

STOP_SCAN_ROWS = _stop_rows_sql(_VALIDATED_PAGES)

UNLIMITED_PLAN_ROWS = f"""
SELECT scan_id, page_no, item_no, {_fields_sql(PLAN_FIELDS)}
FROM {_page_items_sql(_validated_pages_sql("true"))} WHERE endpoint = 'plan'
"""

UNLIMITED_STOP_ROWS = _stop_rows_sql(_validated_pages_sql("true"))
