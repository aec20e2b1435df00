"""DuckDB SQL queries defining the expected results of the feature engineering and regression jobs."""

from gapsmith.plans import people_sql as sql

_POINTS = sql.training_points(sql.FINITE_RESPONDENTS, sql.MODEL_PAIRS)
_AGE_POINTS = sql.training_points(sql.FINITE_RESPONDENTS, sql.AGE_PREDICTOR_PAIRS)
_SCORED_FITS = f"{sql.score_models(_POINTS)} JOIN {sql.fit_models(_POINTS)} USING (target, predictor, n)"
_ONE_HOT_FLAGS = """coalesce(array_to_string([if(category = country, '1', '0') FOR category IN encoded], ''),
    '') AS country_flags"""

PREPARE_MODEL_FEATURES = f"""
SELECT row_id, person_id, age, salary, net_worth, (join_date - min(join_date) OVER ())::DOUBLE AS join_date_days,
    {_ONE_HOT_FLAGS}
FROM (
    SELECT *, (SELECT list(DISTINCT country ORDER BY country) FROM respondents WHERE country IS NOT NULL) AS encoded
    FROM {sql.FINITE_RESPONDENTS})
"""

ONE_HOT_DROP_FIRST = f"""
WITH training AS (SELECT list(DISTINCT country ORDER BY country) AS names
    FROM respondents WHERE country IS NOT NULL AND isfinite(age))
SELECT row_id, {_ONE_HOT_FLAGS}, if(list_contains(encoded, country), 'country_' || country, NULL) AS indicator,
    coalesce(list_contains(categories, country), false) AS seen
FROM (SELECT *, (SELECT names FROM training) AS categories, (SELECT names[2:] FROM training) AS encoded
    FROM respondents)
"""

POLYNOMIAL_FEATURES = f"""
SELECT row_id, age AS age_1, age * age AS age_2, salary AS salary_1, salary * salary AS salary_2 FROM {sql.FINITE_RESPONDENTS}
"""

FIT_LINEAR = f"""
SELECT target, predictor, n, {sql.line_at("0")} AS intercept, l1 / x_spread AS slope, r2, rmse
FROM {_SCORED_FITS} WHERE model = 'linear'
"""

FIT_POLYNOMIAL = f"""
SELECT target, predictor, n, {sql.quadratic_at("0")} AS b0, q1 / x_spread - 2 * q2 * x_mean / pow(x_spread, 2) AS b1,
    q2 / pow(x_spread, 2) AS b2, r2, rmse
FROM {_SCORED_FITS} WHERE model = 'quadratic'
"""

FIT_CATEGORICAL = """
WITH scored AS (
    SELECT country, age, avg(age) OVER (PARTITION BY country) AS predicted
    FROM respondents WHERE isfinite(age) AND country IS NOT NULL),
judged AS (
    SELECT *, first(predicted) OVER (ORDER BY country) AS intercept, country = min(country) OVER () AS is_baseline,
        avg(pow(age - predicted, 2)) OVER () AS mse, var_pop(age) OVER () AS total
    FROM scored)
SELECT country, count(*) AS n, is_baseline, max(predicted) AS predicted, max(predicted - intercept) AS coefficient,
    max(intercept) AS intercept, max(1 - mse / nullif(total, 0)) AS r2, max(sqrt(mse)) AS rmse,
    max(sqrt(total)) AS mean_only_rmse
FROM judged GROUP BY country, is_baseline
"""

FIT_CURVES = f"""
SELECT target, predictor, point_no, x_min + point_no * (x_max - x_min) / 199 AS x, {sql.line_at("x")} AS linear,
    {sql.quadratic_at("x")} AS quadratic, y_mean AS mean_only
FROM (SELECT *, unnest(range(200))::INT AS point_no FROM {sql.fit_models(_POINTS)} WHERE n >= 4)
"""

_SAVED_MODEL_VALUES = ", ".join(
    f"(SELECT {predict_sql('p.age')} FROM models WHERE target = '{target}') AS {target}_{model}"
    for target, _ in sql.AGE_PREDICTOR_PAIRS
    for model, predict_sql in [("linear", sql.line_at), ("quadratic", sql.quadratic_at)]
)
SCORE_SAVED_MODELS = f"""
WITH models AS MATERIALIZED {sql.fit_models(_AGE_POINTS)}
SELECT row_id, age, {_SAVED_MODEL_VALUES} FROM {sql.cleaned("people_raw")} p
"""

LOOCV_BASELINE = f"SELECT target, predictor, n, baseline_rmse FROM {sql.score_models(_POINTS)} WHERE degree = 0"

COMPARE_MODELS = f"""
SELECT target, predictor, model, n, r2, if(degree = 0, NULL, 1 - (1 - r2) * (n - 1) / (n - degree - 1)) AS adj_r2,
    rmse, loocv_rmse, 100 * (1 - loocv_rmse / nullif(baseline_rmse, 0)) AS gain_pct, beats_baseline, preferred
FROM {sql.score_models(_POINTS)} WHERE n >= 4
"""

COMPARE_MODELS_BY_SEGMENT = f"""
SELECT grp AS segment_id, target, n, max(baseline_rmse) AS baseline_rmse,
    max(loocv_rmse) FILTER (degree = 1) AS linear_rmse,
    max(loocv_rmse) FILTER (degree = 2) AS quadratic_rmse, max(model) FILTER (s.preferred) AS preferred,
    bool_or(s.beats_baseline AND s.preferred) AS beats_baseline
FROM {sql.score_models(sql.training_points(sql.FINITE_RESPONDENTS, sql.AGE_PREDICTOR_PAIRS, "segment_id"))} s WHERE n >= 4 GROUP BY grp, target, n
"""

RANK_PREDICTORS = f"""
SELECT target, predictor, n, r2, loocv_rmse, baseline_rmse, beats_baseline,
    (row_number() OVER (PARTITION BY target ORDER BY round(loocv_rmse, 7), predictor))::INT AS predictor_rank
FROM {sql.score_models(sql.training_points(sql.FINITE_RESPONDENTS, sql.ALL_PAIRS))} WHERE n >= 4 AND model = 'linear'
"""

INFLUENTIAL_ROWS = f"""
WITH changes AS (
    SELECT target, row_id, x AS age, y AS actual, (1 + z * z) / o.n AS leverage,
        whole.l1 / whole.x_spread - o.l1 / o.x_spread AS slope_change
    FROM {sql.leave_one_out_predictions(_AGE_POINTS)} o JOIN {sql.fit_models(_AGE_POINTS)} whole USING (target) WHERE o.n >= 4 AND whole.k > 1)
SELECT target, (row_number() OVER (PARTITION BY target ORDER BY round(abs(slope_change), 9) DESC,
    row_id))::INT AS influence_rank,
    * EXCLUDE (target)
FROM changes QUALIFY influence_rank <= 100
"""

_REGISTER_POINTS = sql.training_points("register", sql.MODEL_PAIRS)
_REGISTER_MISSING_COUNTS = sql.union(
    f"""SELECT '{y}' AS target, '{x}' AS predictor, count(*) AS n_missing, count({x}) AS n_reachable
    FROM register WHERE {y} IS NULL"""
    for y, x in sql.MODEL_PAIRS
)
RAW_TO_MODEL_REPORT = f"""
WITH register AS MATERIALIZED {sql.MERGED_PEOPLE},
contests AS (SELECT target, predictor, count(*) FILTER (line_wins) AS wins
    FROM {sql.leave_one_out_predictions(_REGISTER_POINTS)} GROUP BY ALL)
SELECT target, predictor, n, n_missing, n_reachable, r2, loocv_rmse, baseline_rmse, wins, beats_baseline
FROM {sql.score_models(_REGISTER_POINTS)} JOIN {_REGISTER_MISSING_COUNTS} USING (target, predictor)
JOIN contests USING (target, predictor)
WHERE n >= 4 AND model = 'linear'
"""
