"""DuckDB reference SQL for the `ingestion` queries."""

from formlearn.plans.inputs_sql import (
    SURVEY_CTE,
    nullify_missing,
    parsed,
    vocabulary_cte,
    weights,
)
from formlearn.schema import ANSWERS, SURVEY_COLUMNS

_COLUMNS = ", ".join(SURVEY_COLUMNS)


def _split_outside_quotes(
    source: str, keys: str, text_expr: str, separator: str
) -> str:
    """Build a query that splits on every separator, then rejoins fragments split inside quotes."""
    return f"""
        SELECT {keys}, piece_no, string_agg(piece, {separator} ORDER BY place) AS piece
        FROM (SELECT *, sum((quotes_before % 2 = 0)::INT) OVER earlier AS piece_no
              FROM (SELECT *, sum(quotes) OVER earlier - quotes AS quotes_before
                    FROM (SELECT *, len(piece) - len(replace(piece, '"', '')) AS quotes
                          FROM (SELECT {keys}, unnest(pieces) AS piece,
                                       generate_subscripts(pieces, 1) AS place
                                FROM (SELECT *, string_split({text_expr}, {separator}) AS pieces
                                      FROM {source})))
                    WINDOW earlier AS (PARTITION BY {keys} ORDER BY place))
              WINDOW earlier AS (PARTITION BY {keys} ORDER BY place))
        GROUP BY ALL"""


def records(required_filter: str = "is_required") -> str:
    """Build the `files`, `widths` and `records` CTEs, which parse the CSV exports.

    A file is accepted only if its header has every question matching `required_filter`.
    """
    text_expr = r"regexp_replace(csv_text, '^\x{FEFF}', '')"
    pivot_exprs = ", ".join(
        f"max(field) FILTER (column_name = '{c}') AS {c}" for c in SURVEY_COLUMNS
    )
    return rf"""lines AS (
        SELECT file_id, line,
               (row_number() OVER (PARTITION BY file_id ORDER BY piece_no) - 1)::INT AS record_no
        FROM (SELECT *, regexp_replace(piece, '\r$', '') AS line
              FROM ({_split_outside_quotes("survey_files", "file_id", text_expr, "chr(10)")}))
        WHERE line <> ''),
    fields AS (
        SELECT file_id, record_no, piece_no AS field_no,
               if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece) AS field
        FROM ({_split_outside_quotes("lines", "file_id, record_no", "line", "','")})),
    headers AS (
        SELECT file_id, column_name, min(field_no) AS field_no, count(*) AS n_headers
        FROM fields LEFT JOIN questions ON field = header_text WHERE record_no = 0 GROUP BY ALL),
    files AS (
        SELECT file_id, file_name, exported_at,
               coalesce(list(column_name) FILTER (column_name IS NOT NULL), []) AS present,
               list_has_all(present, (SELECT list(column_name) FROM questions WHERE {required_filter}))
                   AS accepted,
               coalesce(sum(n_headers) FILTER (column_name IS NULL), 0)::INT AS n_unknown_headers,
               sum(n_headers) AS header_width
        FROM survey_files LEFT JOIN headers USING (file_id)
        GROUP BY file_id, file_name, exported_at),
    widths AS (
        SELECT file_id, record_no, count(*) AS width FROM fields WHERE record_no > 0 GROUP BY ALL),
    records AS (
        SELECT file_id, record_no,
               TRY_CAST(regexp_extract(student_id, '^[0-9]{{1,18}}$') AS BIGINT) AS student_id,
               {nullify_missing([*ANSWERS, "label"])}
        FROM (SELECT file_id, record_no, {pivot_exprs}
              FROM fields JOIN widths USING (file_id, record_no) JOIN files USING (file_id)
              LEFT JOIN headers USING (file_id, field_no)
              WHERE accepted AND width <= header_width GROUP BY ALL))"""


CSV_FILE_CHECK = f"""WITH {records()}
SELECT file_id, accepted,
       coalesce((SELECT string_agg(column_name, ',' ORDER BY column_name) FROM questions
                 WHERE NOT list_contains(present, column_name)), '') AS absent_columns,
       n_unknown_headers, n_records, n_short, n_long
FROM (SELECT file_id, accepted, present, n_unknown_headers, count(width) AS n_records,
             count(*) FILTER (width < header_width) AS n_short,
             count(*) FILTER (width > header_width) AS n_long
      FROM files LEFT JOIN widths USING (file_id) GROUP BY ALL)"""

CSV_QUARANTINE = f"""WITH {records()}
SELECT file_id, file_name, 0 AS record_no,
       'file lacks required columns: '
           || (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM questions
               WHERE is_required AND NOT list_contains(present, column_name)) AS reason,
       NULL AS raw
FROM files WHERE NOT accepted
UNION ALL
SELECT file_id, file_name, record_no,
       'record has ' || (width - header_width) || ' more fields than the header', line
FROM files JOIN widths USING (file_id) JOIN lines USING (file_id, record_no)
WHERE accepted AND width > header_width"""

CSV_INGEST = f"WITH {records()} SELECT * FROM records"

CSV_RELOAD_LATEST = f"""WITH {records()},
newest AS (
    SELECT file_id, file_name FROM files WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) = 1)
SELECT file_name, record_no, file_id, {_COLUMNS} FROM records JOIN newest USING (file_id)"""

RESPONSE_UPSERT = f"""
SELECT row_id, {_COLUMNS}, edit_id FROM response_edits
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
        AND edit_kind <> 'delete'
UNION ALL
SELECT row_id, {_COLUMNS}, NULL FROM responses ANTI JOIN response_edits USING (row_id)"""

COUNT_VECTORS_REFRESH = f"""WITH {SURVEY_CTE}, {parsed("survey")}, {vocabulary_cte("survey")},
edited AS (SELECT row_id, {nullify_missing(ANSWERS)} FROM ({RESPONSE_UPSERT})),
{parsed("edited")}, {weights("edited")}
SELECT row_id, question, term, term_index, term_count FROM edited_weights"""
