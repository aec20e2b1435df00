"""DuckDB reference queries for the jobs that filter, sort, join and reshape rows."""

from gapsmith.plans import people_sql as sql

FILTER_ROWS = f"""
SELECT row_id, person_id, country, age, country IS NOT DISTINCT FROM 'NZ' AS in_nz
FROM {sql.FINITE_RESPONDENTS} WHERE country IS DISTINCT FROM 'AUS' AND net_worth IS NULL AND age IS NOT NULL
"""

COMPLETE_CASES = """
SELECT row_id, person_id, age, salary, net_worth FROM respondents
WHERE isfinite(age) AND isfinite(salary) AND isfinite(net_worth)
"""

INCOMPLETE_ROWS = f"SELECT *, {sql.count_nulls(sql.FIELD_NAMES)} AS n_missing FROM people_raw WHERE n_missing > 0"

SORT_ROWS = """
SELECT row_number() OVER (ORDER BY person_id NULLS LAST, row_id) AS sort_position, row_id, person_id, full_name
FROM people_raw
"""

FIRST_ROWS = "SELECT * FROM people_raw ORDER BY row_id LIMIT 10"

LOWEST_VALUE_ROWS = f"""
SELECT segment_id, column_name AS measure, v AS lowest, row_id, person_id
FROM {sql.UNPIVOTED_MEASURES} WHERE segment_id IS NOT NULL AND v IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY segment_id, column_name ORDER BY v, row_id) = 1
"""

LOOKUP_LABELS = """
SELECT followup_id, f.row_id, field_name, r.row_id IS NOT NULL AS matched, person_id,
    if(r.row_id IS NULL, NULL, coalesce(full_name, '(no name)')) AS person
FROM followups f LEFT JOIN respondents r ON f.row_id = r.row_id
"""

_LATEST_ANSWERS = ", ".join(
    f"last(amount ORDER BY followup_id) FILTER (field_name = '{m}') AS {m}"
    for m in sql.MEASURE_NAMES
)
PATCH_CELLS = f"""
SELECT row_id, {", ".join(f"coalesce(r.{m}, f.{m}) AS {m}" for m in sql.MEASURE_NAMES)},
    {", ".join(f"r.{m} IS NULL AND f.{m} IS NOT NULL AS {m}_patched" for m in sql.MEASURE_NAMES)}
FROM {sql.FINITE_RESPONDENTS} r
LEFT JOIN (SELECT row_id, {_LATEST_ANSWERS} FROM followups WHERE isfinite(amount) GROUP BY row_id) f USING (row_id)
"""

SPLIT_BY_KEYS = """
SELECT row_id, person_id, if(person_id IN (SELECT person_id FROM withheld_ids), 'withheld', 'train') AS side
FROM respondents
"""

PIVOT_WIDE = f"""
SELECT row_id, {", ".join(f"max(amount) FILTER (field_name = '{m}' AND given = 1) AS {m}" for m in sql.MEASURE_NAMES)},
    count(*) FILTER (given > 1)::INT AS repeated_cells
FROM (
    SELECT row_id, field_name, count(*) AS given, max({sql.finite_or_null("amount")}) AS amount FROM followups
    WHERE row_id IS NOT NULL AND field_name IN {sql.MEASURE_NAMES} GROUP BY row_id, field_name)
GROUP BY row_id
"""
