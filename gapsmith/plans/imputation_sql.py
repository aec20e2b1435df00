"""DuckDB reference queries for the imputation jobs. Iterative and stochastic jobs have no SQL equivalent."""

from gapsmith.plans import people_sql as sql

_AGE_POINTS = sql.training_points(sql.FINITE_RESPONDENTS, sql.AGE_PREDICTOR_PAIRS)
_ALL_POINTS = sql.training_points(sql.FINITE_RESPONDENTS, sql.ALL_PAIRS)
_RULES = {
    "age": ("age <- country (one-hot)", "NONE"),
    "net_worth": ("net_worth <- age (linear)", "LOW"),
    "salary": ("salary <- age (linear)", "LOW"),
}

IMPUTATION_LEDGER = (
    f"WITH fills AS MATERIALIZED {sql.with_imputed_values(sql.FINITE_RESPONDENTS)} SELECT * FROM "
    + sql.union(
        f"""SELECT row_id, '{m}' AS field_name, person_id, full_name, {m}_fill AS imputed_value, '{model}' AS model,
        '{confidence}' AS confidence FROM fills WHERE {m}_fill IS NOT NULL"""
        for m, (model, confidence) in _RULES.items()
    )
)

IMPUTATION_IMPACT = (
    f"WITH fills AS MATERIALIZED {sql.with_imputed_values(sql.FINITE_RESPONDENTS)} SELECT * FROM "
    + sql.union(
        f"""SELECT '{m}' AS measure, count({m}) AS n_observed, avg({m}) AS mean_observed, stddev_samp({m}) AS std_observed,
        count(v) AS n_all, avg(v) AS mean_all, stddev_samp(v) AS std_all
    FROM (SELECT *, coalesce({m}, {m}_fill) AS v FROM fills)"""
        for m in sql.MEASURE_NAMES
    )
)

RATE_IMPUTATION_RULES = f"""
WITH guesses AS (
    SELECT target, predictor, y, by_mean, by_line AS by_rule FROM {sql.leave_one_out_predictions(_AGE_POINTS)}
    UNION ALL
    SELECT 'age', 'country', age, (sum(age) OVER () - age) / (count(*) OVER () - 1) AS by_mean,
        if(count(*) OVER peers = 1, by_mean, (sum(age) OVER peers - age) / (count(*) OVER peers - 1))
    FROM (SELECT country, age - min(age) OVER () AS age FROM respondents WHERE isfinite(age) AND country IS NOT NULL)
    WINDOW peers AS (PARTITION BY country))
SELECT target, predictor, count(*) AS n, sqrt(avg(pow(by_rule - y, 2))) AS loocv_rmse,
    sqrt(avg(pow(by_mean - y, 2))) AS baseline_rmse, 100 * (1 - loocv_rmse / nullif(baseline_rmse, 0)) AS gain_pct,
    CASE WHEN gain_pct >= 10 THEN 'OK' WHEN gain_pct > 1e-7 THEN 'LOW' ELSE 'NONE' END AS confidence
FROM guesses GROUP BY target, predictor HAVING n >= 4
"""

IMPUTE_REGRESSION = f"""
WITH line AS MATERIALIZED {sql.fit_models(sql.training_points(sql.FINITE_RESPONDENTS, [("net_worth", "salary")]))},
scored AS (SELECT *, (SELECT {sql.round_to_cents(sql.line_at("a.salary"))} FROM line WHERE n >= 4) AS fill FROM {sql.FINITE_RESPONDENTS} a)
SELECT row_id, salary, coalesce(s.net_worth, fill) AS net_worth,
    s.net_worth IS NULL AND fill IS NOT NULL AS net_worth_is_imputed
FROM scored s
"""

IMPUTE_BY_CATEGORY = f"""
SELECT row_id, segment_id, coalesce(s.salary, fill) AS salary,
    s.salary IS NULL AND fill IS NOT NULL AS salary_is_imputed
FROM (SELECT *, if(segment_id IS NULL, NULL, avg(salary) OVER (PARTITION BY segment_id)) AS fill FROM {sql.FINITE_RESPONDENTS}) s
"""

IMPUTE_MEAN = f"""
SELECT row_id, {", ".join(f"coalesce(a.{m}, avg(a.{m}) OVER ()) AS {m}" for m in sql.MEASURE_NAMES)},
    {", ".join(f"a.{m} IS NULL AND count(a.{m}) OVER () > 0 AS {m}_filled" for m in sql.MEASURE_NAMES)}
FROM {sql.FINITE_RESPONDENTS} a
"""

IMPUTE_BY_SEGMENT = f"""
WITH lines AS (
    SELECT 'segment' AS fitted_on, * FROM {sql.fit_models(sql.training_points(sql.FINITE_RESPONDENTS, sql.AGE_PREDICTOR_PAIRS, "segment_id"))}
    UNION ALL SELECT 'all', * FROM {sql.fit_models(_AGE_POINTS)})
SELECT row_id, target AS field_name, fitted_on, n AS n_train, {sql.round_to_cents(sql.line_at("age"))} AS imputed_value
FROM {sql.UNPIVOTED_MEASURES} JOIN lines ON target = column_name AND (fitted_on = 'all' OR grp = segment_id)
WHERE v IS NULL AND age IS NOT NULL AND n >= 4
QUALIFY row_number() OVER (PARTITION BY row_id, target ORDER BY fitted_on = 'all') = 1
"""

IMPUTE_BEST_MODEL = f"""
WITH candidates AS (
    SELECT * FROM {sql.score_models(_ALL_POINTS)} JOIN {sql.fit_models(_ALL_POINTS)} USING (grp, target, predictor, n)
    WHERE n >= 4 AND beats_baseline),
winners AS (
    SELECT row_id, target AS column_name, predictor, model,
        if(degree = 1, {sql.line_at("v")}, {sql.quadratic_at("v")}) AS fill
    FROM {sql.UNPIVOTED_MEASURES} c JOIN candidates ON predictor = c.column_name WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, target ORDER BY round(loocv_rmse, 7), degree, predictor) = 1)
SELECT row_id, column_name AS field_name, predictor, model, {sql.round_to_cents("fill")} AS imputed_value
FROM {sql.UNPIVOTED_MEASURES} LEFT JOIN winners USING (row_id, column_name) WHERE v IS NULL
"""


def _knn_imputation_sql(group_expr: str) -> str:
    """Build a brute-force KNN query that compares each incomplete row with every donor in its group."""
    n_shared_features = " + ".join(
        f"(g.{m} - d.{m} IS NOT NULL)::INT" for m in sql.MEASURE_NAMES
    )
    squared_distance = " + ".join(
        f"coalesce((g.{m} - d.{m}) * (g.{m} - d.{m}), 0)" for m in sql.MEASURE_NAMES
    )
    return f"""(
    WITH known AS MATERIALIZED (
        SELECT *, {group_expr} AS grp, avg(v) OVER (PARTITION BY {group_expr}, column_name) AS mean FROM {sql.UNPIVOTED_MEASURES}),
    nearest AS (
        SELECT g.row_id, g.column_name, min_by(d.v, (3 / ({n_shared_features}) * ({squared_distance}), d.row_id), 3) AS donated
        FROM known g JOIN known d ON g.column_name = d.column_name AND g.grp IS NOT DISTINCT FROM d.grp
        WHERE g.v IS NULL AND d.v IS NOT NULL AND {n_shared_features} > 0 GROUP BY ALL)
    SELECT row_id, column_name AS field_name, segment_id, coalesce(len(donated), 0)::INT AS n_donors,
        coalesce(list_avg(donated), mean) AS imputed_value
    FROM known LEFT JOIN nearest USING (row_id, column_name) WHERE v IS NULL)"""


IMPUTE_KNN = f"SELECT * EXCLUDE (segment_id) FROM {_knn_imputation_sql('true')}"

IMPUTE_KNN_BY_SEGMENT = f"SELECT * FROM {_knn_imputation_sql('segment_id')}"
