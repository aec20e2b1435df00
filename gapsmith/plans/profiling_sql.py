"""DuckDB SQL queries defining the expected results of the profiling jobs."""

from gapsmith.plans import people_sql as sql

_UNPIVOTED_RAW = sql.unpivot("people_raw", sql.FIELD_NAMES, "VARCHAR")
_RESPONDENT_COLUMN_TYPES = {
    "person_id": "bigint",
    "full_name": "string",
    "age": "double",
    "net_worth": "double",
    "country": "string",
    "salary": "double",
    "join_date": "date",
    "segment_id": "bigint",
}

_COLUMN_COUNTS = sql.union(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_present, n_rows - n_present AS n_missing,
        100 * n_missing / nullif(n_rows, 0) AS missing_pct, count(DISTINCT {c}) AS n_distinct FROM people_raw"""
    for c in sql.FIELD_NAMES
)
PROFILE_RAW_PEOPLE = f"""
SELECT * FROM {_COLUMN_COUNTS} LEFT JOIN (
    SELECT column_name, v AS top_value, count(*) AS top_count
    FROM {_UNPIVOTED_RAW} WHERE v IS NOT NULL GROUP BY column_name, v
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(row_id)) = 1
) USING (column_name)
"""

AUDIT_RAW_PEOPLE = f"""
SELECT count(*) AS n_rows, count(*) - count(DISTINCT ({sql.FIELDS})) AS duplicate_rows,
    count(*) FILTER (copies > 1) AS rows_in_duplicate_groups, count(DISTINCT person_id) AS distinct_ids,
    count(*) - count(person_id) AS rows_without_id, count(DISTINCT person_id) FILTER (records > 1) AS repeated_ids,
    count(person_id) FILTER (records > 1) AS rows_with_repeated_id, count(*) FILTER (gaps > 0) AS incomplete_rows,
    coalesce(sum(gaps), 0)::BIGINT AS missing_cells, count(DISTINCT country) AS country_spellings
FROM (
    SELECT *, count(*) OVER (PARTITION BY {sql.FIELDS}) AS copies, count(*) OVER (PARTITION BY person_id) AS records,
        {sql.count_nulls(sql.FIELD_NAMES)} AS gaps
    FROM people_raw)
"""

TABLE_INFO = "SELECT * FROM " + sql.union(
    f"""SELECT '{c}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        '{data_type}' IN ('bigint', 'double') AS is_numeric,
        count(*) AS n_rows, count({c}) AS n_present, n_rows - n_present AS n_missing FROM {sql.FINITE_RESPONDENTS}"""
    for position, (c, data_type) in enumerate(_RESPONDENT_COLUMN_TYPES.items(), 1)
)

NUMERIC_FEATURES = (
    f"SELECT column_name, data_type, n_missing FROM ({TABLE_INFO}) WHERE is_numeric"
)

COUNT_DISTINCT = "SELECT * FROM " + sql.union(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM {sql.FINITE_RESPONDENTS}"
    for c in _RESPONDENT_COLUMN_TYPES
)

VALUE_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, min(row_id)) AS sort_position, country, count(*) AS n_rows
FROM people_raw GROUP BY country
"""

DISTINCT_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(row_id)) AS seen_order,
    v AS raw_text, min(row_id) AS first_row_id
FROM {sql.unpivot("people_raw", ["full_name", "country"], "VARCHAR")} GROUP BY column_name, v
"""

APPROX_FREQUENT_VALUES = f"""
SELECT column_name, v AS raw_text, count(*) AS approx_count FROM {_UNPIVOTED_RAW} WHERE v IS NOT NULL
GROUP BY column_name, v HAVING 100 * count(*) >= (SELECT count(*) FROM people_raw)
"""
