"""DuckDB reference queries for the CSV pipeline jobs, run against the archived lines."""

from gapsmith.plans import people_sql as sql
from gapsmith.sources.deliveries import NULL_TOKENS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

INGEST_PEOPLE_CSV = f"""
WITH body AS (SELECT * FROM people_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)),
accepted AS (
    SELECT file_name, line_no,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS texts
    FROM body WHERE line_text != '' AND regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN}){{1,7}}')),
records AS (SELECT *, [if(list_contains({["", *NULL_TOKENS]}, f), NULL, f) FOR f IN texts] AS fields FROM accepted)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
    if(regexp_full_match(fields[1], '[0-9]{{1,18}}'), TRY_CAST(fields[1] AS BIGINT), NULL) AS person_id,
    {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(sql.FIELD_NAMES[1:], 2))}
FROM records
"""

CSV_TO_PUBLISHED_PEOPLE = f"""
WITH ingested AS MATERIALIZED (SELECT row_number() OVER (ORDER BY file_name, record_no) AS row_id, *
    FROM ({INGEST_PEOPLE_CSV})),
firsts AS (SELECT * FROM ingested QUALIFY row_number() OVER (PARTITION BY {sql.FIELDS} ORDER BY row_id) = 1),
register AS MATERIALIZED {sql.merged(sql.cleaned("firsts"))}
SELECT file_name, record_no, f.* EXCLUDE (row_id) FROM {sql.apply_fills_with_flags("register")} f JOIN ingested USING (row_id)
"""
