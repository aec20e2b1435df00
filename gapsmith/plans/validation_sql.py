"""DuckDB reference queries for the validation jobs. The iterative and randomised jobs cannot be expressed in SQL."""

from gapsmith.plans import people_sql as sql

HOLDOUT_VALIDATION = f"""
WITH train AS (SELECT * FROM {sql.FINITE_RESPONDENTS} ANTI JOIN withheld_ids USING (person_id)),
withheld AS (SELECT * FROM {sql.FINITE_RESPONDENTS} SEMI JOIN withheld_ids USING (person_id)),
tests AS (
    SELECT row_id, target, unnest(['mean', 'linear', 'quadratic']) AS model, person_id, n AS n_train, y AS actual,
        unnest([y_mean, {sql.line_at("x")}, {sql.quadratic_at("x")}]) AS predicted
    FROM {sql.training_points("withheld", sql.AGE_PREDICTOR_PAIRS)} JOIN {sql.fit_models(sql.training_points("train", sql.AGE_PREDICTOR_PAIRS))} USING (target))
SELECT *, predicted - actual AS signed_error, 100 * abs(signed_error) / nullif(abs(actual), 0) AS error_pct FROM tests
"""

HOLDOUT_SCOREBOARD = f"""
SELECT target, max(n_tests) AS n_tests, max(error) FILTER (model = 'linear') AS linear_error_pct,
    max(error) FILTER (model = 'quadratic') AS quadratic_error_pct,
        max(error) FILTER (model = 'mean') AS mean_only_error_pct,
    first(model ORDER BY round(error, 8), list_position(['linear', 'quadratic', 'mean'], model)) AS best_model
FROM (SELECT target, model, count(*) AS n_tests, avg(error_pct) AS error
    FROM ({HOLDOUT_VALIDATION}) WHERE actual != 0 GROUP BY ALL)
GROUP BY target
"""

_MASKING_RESULTS = f"""(
SELECT target, row_id, coalesce(full_name, '(no name)') AS person, y AS actual, by_line AS predicted,
    by_mean AS mean_only,
    if(abs(by_line - y) < 1e-8, 0, by_line - y) AS signed_error,
        100 * abs(by_line - y) / nullif(abs(y), 0) AS error_pct,
    100 * abs(by_mean - y) / nullif(abs(y), 0) AS mean_only_error_pct, line_wins AS model_wins, country, age
FROM {sql.leave_one_out_predictions(sql.training_points(sql.FINITE_RESPONDENTS, sql.AGE_PREDICTOR_PAIRS))})"""

MASKING_VALIDATION = f"SELECT * EXCLUDE (country, age) FROM {_MASKING_RESULTS}"

MASKING_SUMMARY = f"""
SELECT target, count(*) AS n_tests, count(*) FILTER (model_wins) AS wins, avg(error_pct) AS mean_error_pct,
    median(error_pct) AS median_error_pct, max(error_pct) AS worst_error_pct
FROM {_MASKING_RESULTS} GROUP BY target
"""

MASKING_BY_STRATUM = f"""
SELECT target, country, (10 * floor(age / 10))::BIGINT AS age_band, count(*) AS n_tests,
    count(*) FILTER (model_wins) AS wins,
    avg(signed_error) AS bias, sqrt(avg(pow(signed_error, 2))) AS rmse, avg(error_pct) AS mean_error_pct
FROM {_MASKING_RESULTS} GROUP BY ALL
"""

ERROR_BIAS = f"""
SELECT target, count(*) AS n_tests, count(*) FILTER (signed_error > 0) AS n_over,
    count(*) FILTER (signed_error < 0) AS n_under,
    max(signed_error) AS worst_over, min(signed_error) AS worst_under,
        {sql.finite_or_null("corr(actual, signed_error)")} AS correlation
FROM {_MASKING_RESULTS} GROUP BY target
"""
