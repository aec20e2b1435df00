"""DuckDB reference query for the part of the triage job expressible in SQL: the merged table before imputation."""

from gapsmith.plans import people_sql as sql

_SOURCE_COLUMNS = ", ".join(
    f"CASE WHEN c.{m} IS NOT NULL THEN 'recorded' WHEN r.{m} IS NOT NULL THEN 'merged' END AS {m}_source"
    for m in sql.MEASURE_NAMES
)

MERGED_WITH_SOURCES = f"""
SELECT row_id, r.person_id, r.age, r.salary, r.net_worth, {_SOURCE_COLUMNS}
FROM {sql.MERGED_PEOPLE} r JOIN {sql.CLEANED_PEOPLE} c USING (row_id)
"""
