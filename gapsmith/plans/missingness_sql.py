"""DuckDB SQL queries defining the expected results of the missing-data diagnostics."""

from itertools import combinations

from gapsmith.plans import people_sql as sql

_COLUMNS = ["person_id", "full_name", *sql.MEASURE_NAMES, "country", "join_date"]
_N_MISSING_MEASURES = sql.count_nulls(sql.MEASURE_NAMES)

MISSING_PROFILE = "SELECT * FROM " + sql.union(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_present, n_rows - n_present AS n_missing,
        100 * n_missing / nullif(n_rows, 0) AS missing_pct FROM {sql.FINITE_RESPONDENTS}"""
    for c in [*_COLUMNS, "segment_id"]
)

COMPLETENESS = f"""
SELECT sum(n_rows)::BIGINT AS n_cells, sum(n_missing)::BIGINT AS missing_cells,
    100 * (1 - missing_cells / nullif(n_cells, 0)) AS completeness_pct
FROM ({MISSING_PROFILE})
"""

MISSING_BY_COUNTRY = f"""
SELECT country, column_name AS measure, count(*) AS n_rows, n_rows - count(v) AS n_missing,
    100 * n_missing / n_rows AS missing_pct, 100 * (1 - avg({_N_MISSING_MEASURES}) / 3) AS completeness_pct
FROM {sql.UNPIVOTED_MEASURES} GROUP BY country, column_name
"""


def _stage_counts_sql(label: str, columns) -> str:
    counts = (
        f"(SELECT coalesce(sum({sql.count_nulls(columns)}), 0)::BIGINT FROM {stage}_rows) AS missing_{stage}"
        for stage in ["raw", "cleaned", "merged", "imputed"]
    )
    return f"SELECT '{label}' AS column_name, {', '.join(counts)}"


MISSING_BY_STAGE = f"""
WITH raw_rows AS (SELECT * FROM people_raw), cleaned_rows AS MATERIALIZED {sql.CLEANED_PEOPLE},
merged_rows AS MATERIALIZED {sql.merged("cleaned_rows")}, imputed_rows AS MATERIALIZED {sql.apply_fills_with_flags("merged_rows")}
SELECT *, missing_cleaned - missing_merged AS recovered_by_merge, missing_merged - missing_imputed AS filled
FROM {sql.union([*(_stage_counts_sql(c, [c]) for c in sql.FIELD_NAMES), _stage_counts_sql("total", sql.FIELD_NAMES)])}
"""

MISSING_MASK = f"""
SELECT row_id, {", ".join(f"{c} IS NULL AS {c}_missing" for c in _COLUMNS)}, 3 - {_N_MISSING_MEASURES} AS measures_present
FROM {sql.FINITE_RESPONDENTS}
"""

_LACKING, _PRESENT = (
    ", ".join(f"if({m} {predicate}, '{m}', NULL)" for m in sql.MEASURE_NAMES)
    for predicate in ["IS NULL", "IS NOT NULL"]
)
MISSING_PATTERNS = f"""
SELECT row_id, coalesce(full_name, '(no name)') AS person,
    CASE gaps WHEN 0 THEN 'COMPLETE' WHEN 3 THEN 'UNIT non-response' ELSE 'ITEM non-response' END AS kind,
    if(gaps = 0, '-', concat_ws(', ', {_LACKING})) AS missing_fields,
    if(gaps = 3, 'NONE', concat_ws(', ', {_PRESENT})) AS predictors_left, 3 - gaps AS n_present
FROM (SELECT *, {_N_MISSING_MEASURES} AS gaps FROM {sql.FINITE_RESPONDENTS})
"""

MISSING_PATTERN_SUMMARY = f"""
SELECT missing_fields, kind, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS row_pct,
    (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS kind_rows, sum(3 - n_present)::BIGINT AS n_gaps,
    if(kind = 'ITEM non-response', n_gaps, 0) AS reachable_gaps
FROM ({MISSING_PATTERNS}) GROUP BY missing_fields, kind
"""

MISSING_PATTERN_EXAMPLES = f"""
SELECT missing_fields, kind, (row_number() OVER (PARTITION BY missing_fields ORDER BY row_id))::INT AS example_no,
    row_id, person
FROM ({MISSING_PATTERNS}) QUALIFY example_no <= 10
"""

MISSINGNESS_CORRELATION = "SELECT * FROM " + sql.union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) - count({a}) AS missing_a,
        count(*) - count({b}) AS missing_b,
        count(*) FILTER ({a} IS NULL AND {b} IS NULL) AS missing_both,
        {sql.finite_or_null(f"corr(({a} IS NULL)::INT, ({b} IS NULL)::INT)")} AS correlation FROM {sql.FINITE_RESPONDENTS}"""
    for a, b in combinations(_COLUMNS, 2)
)

IMPUTATION_FEASIBILITY = "SELECT * FROM " + sql.union(
    f"""SELECT '{y}' AS target, '{x}' AS predictor, count(*) AS n_missing, count({x}) AS n_reachable,
        n_reachable > 0 AS usable FROM {sql.FINITE_RESPONDENTS} WHERE {y} IS NULL"""
    for y, x in [*sql.MODEL_PAIRS, ("age", "salary")]
)
