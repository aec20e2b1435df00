"""DuckDB reference queries for the duplicate row and duplicate key jobs."""

from gapsmith.plans import people_sql as sql

MARK_DUPLICATES = f"""
SELECT row_id, min(row_id) OVER (PARTITION BY {sql.FIELDS}) AS first_row_id, row_id != first_row_id AS is_duplicate
FROM people_raw
"""

DROP_DUPLICATES = f"SELECT min(row_id) AS row_id, {sql.FIELDS}, count(*) AS n_copies FROM people_raw GROUP BY ALL"

DUPLICATE_KEYS = """
SELECT row_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_records,
    row_number() OVER (PARTITION BY person_id ORDER BY row_id) AS record_no, full_name, age
FROM people_raw WHERE person_id IS NOT NULL QUALIFY n_records > 1
"""

KEY_CONFLICTS = f"""
WITH records AS MATERIALIZED {sql.CLEANED_PEOPLE},
known AS (
    SELECT person_id, column_name, row_id, v AS text_value
    FROM {sql.unpivot("records", ["full_name", "country"], "VARCHAR")} WHERE v IS NOT NULL
    UNION ALL BY NAME
    SELECT person_id, column_name, row_id, v AS number_value
    FROM {sql.unpivot("records", sql.MEASURE_NAMES)} WHERE v IS NOT NULL
    UNION ALL BY NAME
    SELECT person_id, column_name, row_id, v AS date_value
    FROM {sql.unpivot("records", ["join_date"], "DATE")} WHERE v IS NOT NULL),
competing AS (
    SELECT person_id, column_name, min(row_id) AS first_row_id, text_value, number_value, date_value
    FROM known WHERE person_id IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER cell AS n_values, first_row_id = min(first_row_id) OVER cell AS kept
FROM competing WINDOW cell AS (PARTITION BY person_id, column_name) QUALIFY n_values > 1
"""
