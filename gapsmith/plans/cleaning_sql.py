"""DuckDB reference queries for the cleaning jobs."""

from gapsmith.plans import people_sql as sql

PARSE_NUMBER_WORDS = f"""
SELECT row_id, column_name, v AS raw_text, {sql.words("v")} AS parsed
FROM {sql.unpivot("people_raw", sql.MEASURE_NAMES, "VARCHAR")} WHERE parsed IS NOT NULL
"""

CLEAN_NUMBERS = (
    f"SELECT row_id, age, net_worth, salary FROM {sql.cleaned('people_raw')}"
)

STANDARDIZE_CODES = f"""
WITH aliases AS (SELECT {sql.normalize_code("spelling")} AS spelled, min({sql.normalize_code("country_code")}) AS code
    FROM country_aliases GROUP BY 1)
SELECT row_id, coalesce(code, {sql.normalize_code("country")}) AS country, code IS NOT NULL AS listed
FROM people_raw LEFT JOIN aliases ON spelled = {sql.normalize_code("country")}
"""

PARSE_DATES = f"""
SELECT row_id, day AS join_date, if(typed IS NULL, 'missing', if(day IS NULL, 'rejected', 'parsed')) AS outcome
FROM (SELECT row_id, join_date AS typed, {sql.date("join_date")} AS day FROM people_raw)
"""

CLEANING_OUTCOMES = f"""
WITH texts AS (
    SELECT column_name, v, count(*) AS n, min(row_id) AS seen,
        CASE WHEN v IS NULL THEN 'missing'
            WHEN if(column_name = 'join_date', {sql.date("v")} IS NULL, {sql.number("v")} IS NULL) THEN 'rejected'
            ELSE 'parsed' END AS outcome
    FROM {sql.unpivot("people_raw", [*sql.MEASURE_NAMES, "join_date"], "VARCHAR")} GROUP BY column_name, v)
SELECT column_name, outcome, sum(n)::BIGINT AS n_cells, 100 * sum(n) / (SELECT count(*) FROM people_raw) AS cell_pct,
    first(v ORDER BY n DESC, seen) AS top_text, if(outcome = 'missing', NULL, max(n)) AS top_count
FROM texts GROUP BY column_name, outcome
"""

CLEAN_PEOPLE = f"SELECT * FROM {sql.CLEANED_PEOPLE}"

CLEAN_AND_MERGE_PEOPLE = f"SELECT * FROM {sql.MERGED_PEOPLE}"

_RANGE_RULES = {
    "age_negative": ("age", "< 0"),
    "age_over_120": ("age", "> 120"),
    "salary_negative": ("salary", "< 0"),
    "net_worth_negative": ("net_worth", "< 0"),
}
_RANGE_CHECKS = sql.union(
    f"""SELECT '{rule}' AS check_name, count(*) AS n_checked, count(*) FILTER ({column} {condition}) AS violations
    FROM checked"""
    for rule, (column, condition) in _RANGE_RULES.items()
)
_CHECK_STATUS_COLUMNS = (
    "100 * (1 - violations / nullif(n_checked, 0)) AS ok_pct, violations = 0 AS passed"
)

VALIDATE_CLEANED_PEOPLE = f"""
WITH checked AS MATERIALIZED {sql.MERGED_PEOPLE}
SELECT *, {_CHECK_STATUS_COLUMNS} FROM (
    {_RANGE_CHECKS}
    UNION ALL SELECT 'duplicate_rows', count(*), count(*) - count(DISTINCT ({sql.FIELDS})) FROM checked
    UNION ALL SELECT 'duplicate_ids', count(*), count(person_id) - count(DISTINCT person_id) FROM checked
    UNION ALL SELECT 'missing_cells', 7 * count(*), coalesce(sum({sql.count_nulls(sql.FIELD_NAMES)}), 0)::BIGINT
    FROM checked)
"""

VALIDATE_RANGES = f"WITH checked AS {sql.FINITE_RESPONDENTS} SELECT *, {_CHECK_STATUS_COLUMNS} FROM {_RANGE_CHECKS}"

RANGE_VIOLATIONS = "SELECT * FROM " + sql.union(
    f"SELECT row_id, '{rule}' AS rule_name, person_id, {column} AS bad_value FROM {sql.FINITE_RESPONDENTS} WHERE {column} {condition}"
    for rule, (column, condition) in _RANGE_RULES.items()
)

_NON_KEY_FIELDS = sql.FIELD_NAMES[1:]
UPSERT_PEOPLE = f"""
WITH records AS (
    SELECT 0 AS source, * FROM {sql.MERGED_PEOPLE}
    UNION ALL SELECT 1, row_id, {sql.FIELDS} FROM {sql.cleaned(sql.DEDUPLICATED_FEED)})
SELECT if(min(source) = 0, 'raw', 'feed') AS origin, first(row_id ORDER BY source, row_id) AS row_id, person_id,
    {", ".join(f"first({c} ORDER BY source, r.row_id) FILTER ({c} IS NOT NULL) AS {c}" for c in _NON_KEY_FIELDS)},
    CASE WHEN min(source) = 1 THEN 'inserted'
        WHEN {" OR ".join(f"min(source) FILTER (r.{c} IS NOT NULL) = 1" for c in _NON_KEY_FIELDS)} THEN 'updated'
        ELSE 'kept' END AS outcome
FROM records r GROUP BY person_id, if(person_id IS NULL, [source, r.row_id], NULL)
"""
