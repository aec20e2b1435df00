"""DuckDB reference queries for the data that the publishing jobs read back from their output files."""

from gapsmith.plans import people_sql as sql
from gapsmith.plans.cleaning_sql import UPSERT_PEOPLE
from gapsmith.plans.imputation_sql import IMPUTATION_LEDGER

EXPORT_PEOPLE_CSV = f"""SELECT * REPLACE (nullif(full_name, '') AS full_name, nullif(country, '') AS country)
FROM {sql.FINITE_RESPONDENTS}"""

IMPUTE_AND_PUBLISH = f"SELECT * EXCLUDE (full_name, country, join_date, segment_id) FROM {sql.apply_fills_with_flags(sql.FINITE_RESPONDENTS)}"

REPUBLISH_PREDICTIONS = f"""
SELECT row_id, {sql.round_to_cents(sql.line_at("age"))} AS old_value, {sql.round_to_cents(sql.quadratic_at("age"))} AS new_value,
    new_value AS filled_value
FROM {sql.UNPIVOTED_MEASURES} JOIN {sql.fit_models(sql.training_points(sql.FINITE_RESPONDENTS, [("net_worth", "age")]))} ON target = column_name
WHERE v IS NULL AND age IS NOT NULL AND n >= 4
"""

RECONCILE_LATE_ANSWERS = f"""
WITH answers AS (
    SELECT row_id, field_name, arg_max(amount, followup_id) AS answer FROM followups WHERE isfinite(amount) GROUP BY ALL
), cells AS (
    SELECT field_name, country, answer, imputed_value - answer AS miss, mean - answer AS mean_miss
    FROM ({IMPUTATION_LEDGER}) LEFT JOIN answers USING (row_id, field_name)
    JOIN (SELECT row_id, country FROM respondents) USING (row_id)
    JOIN (SELECT column_name AS field_name, avg(v) AS mean FROM {sql.UNPIVOTED_MEASURES} GROUP BY ALL) USING (field_name)
)
SELECT field_name, country, count(answer) AS n_answered, count(*) - count(answer) AS n_left, avg(miss) AS bias,
    sqrt(avg(miss * miss)) AS rmse, sqrt(avg(mean_miss * mean_miss)) AS mean_only_rmse,
    count(*) FILTER (abs(miss) < abs(mean_miss)) AS wins,
    median(100 * abs(miss) / nullif(abs(answer), 0)) AS median_error_pct
FROM cells GROUP BY ALL
"""


def _unpivot_published(imputed_table: str) -> str:
    return sql.union(
        f"""SELECT origin, row_id, '{name}' AS field_name, person_id, coalesce({name}, {name}_fill) AS v,
            if({name} IS NOT NULL, 'observed', if(v IS NULL, 'missing', 'imputed')) AS state FROM {imputed_table}"""
        for name in sql.MEASURE_NAMES
    )


REFRESH_PUBLISHED_PEOPLE = f"""
WITH stored AS MATERIALIZED (SELECT 'raw' AS origin, * FROM {sql.MERGED_PEOPLE}), updated AS MATERIALIZED ({UPSERT_PEOPLE}),
    earlier AS MATERIALIZED {sql.with_imputed_values("stored")}, later AS MATERIALIZED {sql.with_imputed_values("updated")}
SELECT origin, row_id, field_name, b.person_id, coalesce(a.state, 'absent') AS old_state, b.state AS new_state,
    a.v AS old_value, b.v AS new_value
FROM {_unpivot_published("earlier")} a RIGHT JOIN {_unpivot_published("later")} b USING (origin, row_id, field_name)
WHERE old_state != new_state OR new_state = 'imputed'
"""
