"""DuckDB SQL for the expected output of each streaming job after it has processed the entire feed."""

from gapsmith.plans import people_sql as sql

_CLEANED_FEED = sql.cleaned(sql.DEDUPLICATED_FEED)

STREAM_CLEAN_PEOPLE = f"SELECT * FROM {_CLEANED_FEED}"

STREAM_DROP_DUPLICATES = f"SELECT DISTINCT {sql.FIELDS} FROM people_feed"

STREAM_MERGE_PEOPLE = f"SELECT * FROM {sql.merged(_CLEANED_FEED)}"

STREAM_QUALITY_BY_DAY = f"""
SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_day, column_name AS measure, count(*) AS n_rows,
    count(*) FILTER (v IS NULL) AS n_missing, count(v) FILTER (parsed IS NULL) AS n_rejected,
    count(*) FILTER (parsed < 0 OR (column_name = 'age' AND parsed > 120)) AS n_out_of_range,
    100 * (n_rows - n_missing - n_rejected) / n_rows AS usable_pct
FROM (SELECT *, {sql.number("v")} AS parsed FROM {sql.unpivot(sql.DEDUPLICATED_FEED, sql.MEASURE_NAMES, "VARCHAR")}) GROUP BY 1, 2
"""

_IMPUTED_CELLS = sql.union(
    f"SELECT row_id, '{measure}' AS field_name, person_id, age, {measure}_fill AS imputed_value FROM fills"
    for measure, _ in sql.AGE_PREDICTOR_PAIRS
)
STREAM_IMPUTE_PEOPLE = f"""
WITH feed AS MATERIALIZED {_CLEANED_FEED}, fills AS {sql.with_imputed_values("feed", sql.FINITE_RESPONDENTS)}
SELECT * FROM {_IMPUTED_CELLS} WHERE imputed_value IS NOT NULL
"""

STREAM_REFIT_LINEAR = f"""
SELECT grp AS country, n, x_mean AS mean_age, y_mean AS mean_salary, {sql.line_at("0")} AS intercept,
    l1 / x_spread AS slope
FROM {sql.fit_models(sql.training_points(_CLEANED_FEED, [("salary", "age")], "country"))} WHERE n >= 4
"""
