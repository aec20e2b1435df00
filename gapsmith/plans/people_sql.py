"""DuckDB SQL fragments shared by the expected-result queries. Each is a parenthesised subquery or an expression.

They favour readability over speed, and use different algorithms from the Spark operators wherever possible.
"""

from __future__ import annotations

_WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNITS = "['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine']"
_TENS = "['ten', 'twenty', 'thirty', 'forty', 'fifty', 'sixty', 'seventy', 'eighty', 'ninety']"

FIELD_NAMES = (
    "person_id",
    "full_name",
    "age",
    "net_worth",
    "country",
    "salary",
    "join_date",
)
FIELDS = ", ".join(FIELD_NAMES)
MEASURE_NAMES = ("age", "salary", "net_worth")
AGE_PREDICTOR_PAIRS = (("salary", "age"), ("net_worth", "age"))
MODEL_PAIRS = (*AGE_PREDICTOR_PAIRS, ("net_worth", "salary"))
ALL_PAIRS = tuple((a, b) for a in MEASURE_NAMES for b in MEASURE_NAMES if a != b)


def union(queries) -> str:
    return "(" + " UNION ALL ".join(queries) + ")"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_code(expr: str) -> str:
    return f"nullif(upper({trim_whitespace(expr)}), '')"


def words(expr: str) -> str:
    tokens = f"regexp_split_to_array(lower({expr}), '[{_WHITESPACE_CHARS}-]+')"
    token_value = f"coalesce(list_position({_UNITS}, w), 0) + 10 * coalesce(list_position({_TENS}, w), 0)"
    return f"""(nullif(list_sum([{token_value} FOR w IN {tokens}]), 0) * if(list_contains({tokens}, 'thousand'), 1000,
        1))::BIGINT"""


def number(expr: str) -> str:
    normalized = trim_whitespace(f"replace(lower({expr}), ',', '')")
    digits = "[0-9]+(_[0-9]+)*"
    number_pattern = rf"[+-]?({digits}\.?|({digits})?\.{digits})(e[+-]?{digits})?"
    value = finite_or_null(f"TRY_CAST(replace({normalized}, '_', '') AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({normalized}, '{number_pattern}') THEN {value} ELSE {words(normalized)} END"


def date(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND {expr} NOT LIKE '%/0000'"
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"


def round_to_cents(expr: str) -> str:
    return f"round_even(round(({expr}) * 100, 7), 0) / 100"


def count_nulls(columns) -> str:
    return "(" + " + ".join(f"({name} IS NULL)::INT" for name in columns) + ")"


def cleaned(table: str) -> str:
    return f"""(SELECT * REPLACE (
        {number("age")} AS age, {number("net_worth")} AS net_worth, {number("salary")} AS salary,
        if({normalize_code("country")} = 'AU', 'AUS', {normalize_code("country")}) AS country, {date("join_date")} AS join_date
    ) FROM {table})"""


def merged(table: str) -> str:
    first_non_nulls = ", ".join(
        f"first({c} ORDER BY row_id) FILTER ({c} IS NOT NULL) AS {c}"
        for c in FIELD_NAMES[1:]
    )
    return f"""(SELECT min(row_id) AS row_id, person_id, {first_non_nulls}
        FROM {table} r GROUP BY person_id, if(person_id IS NULL, r.row_id, NULL))"""


def unpivot(table: str, columns, data_type: str = "DOUBLE") -> str:
    """Unpivot `columns` to long format, adding the name as `column_name` and the value as `v`."""
    return union(
        f"SELECT *, '{name}' AS column_name, {name}::{data_type} AS v FROM {table}"
        for name in columns
    )


def training_points(table: str, pairs, group_key: str = "0") -> str:
    return union(
        f"SELECT *, {group_key} AS grp, '{y}' AS target, '{x}' AS predictor, {x} AS x, {y} AS y FROM {table} "
        f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND {group_key} IS NOT NULL"
        for y, x in pairs
    )


def _standardize(points: str) -> str:
    return f"""(SELECT *, (x - x_mean) / x_spread AS z, y - y_mean AS v FROM (
        SELECT *, count(*) OVER fit AS n, avg(x) OVER fit AS x_mean,
            coalesce(nullif(stddev_pop(x) OVER fit, 0), 1) AS x_spread,
            if(min(y) OVER fit = max(y) OVER fit, y, avg(y) OVER fit) AS y_mean,
            count(DISTINCT x) OVER fit AS n_distinct, count(*) OVER (PARTITION BY grp, target, predictor, x) AS n_tied
        FROM {points} WINDOW fit AS (PARTITION BY grp, target, predictor)))"""


_POWER_SUMS = {
    "s0": "1",
    "s1": "z",
    "s2": "z * z",
    "s3": "z * z * z",
    "s4": "z * z * z * z",
    "t0": "v",
    "t1": "z * v",
    "t2": "z * z * v",
}


def _solve_normal_equations(sums: str) -> str:
    """Solve for the linear (l0, l1) and quadratic (q0, q1, q2) coefficients in z, given k distinct predictor values."""
    return f"""(SELECT *, s2 - s1 * s1 / s0 AS zz, s3 - s1 * s2 / s0 AS zq, s4 - s2 * s2 / s0 AS qq,
        t1 - s1 * t0 / s0 AS zv, t2 - s2 * t0 / s0 AS qv,
        if(k > 1, zv / zz, 0) AS l1, y_mean + (t0 - l1 * s1) / s0 AS l0,
        if(k > 2, (qv * zz - zv * zq) / (qq * zz - zq * zq), 0) AS q2, if(k > 1, (zv - q2 * zq) / zz, 0) AS q1,
        y_mean + (t0 - q1 * s1 - q2 * s2) / s0 AS q0
    FROM {sums})"""


def fit_models(points: str) -> str:
    """Compute one row of coefficients per group, target and predictor, for use with `line_at` and `quadratic_at`."""
    sums = ", ".join(
        f"sum({term})::DOUBLE AS {name}" for name, term in _POWER_SUMS.items()
    )
    return _solve_normal_equations(
        f"""(SELECT grp, target, predictor, max(n) AS n, max(x_mean) AS x_mean, max(x_spread) AS x_spread,
        max(y_mean) AS y_mean, min(x) AS x_min, max(x) AS x_max, max(n_distinct) AS k, {sums}
    FROM {_standardize(points)} GROUP BY ALL)"""
    )


def line_at(x: str) -> str:
    return f"(l0 + l1 * ({x} - x_mean) / x_spread)"


def quadratic_at(x: str) -> str:
    return f"(q0 + q1 * ({x} - x_mean) / x_spread + q2 * pow(({x} - x_mean) / x_spread, 2))"


def leave_one_out_predictions(points: str) -> str:
    """Compute leave-one-out mean, linear and quadratic predictions by subtracting each point's terms from the sums."""
    sums = ", ".join(
        f"(fsum({term}) OVER fit - {term})::DOUBLE AS {name}"
        for name, term in _POWER_SUMS.items()
    )
    leave_one_out_sums = f"""(SELECT *, n_distinct - (n_tied = 1)::INT AS k, {sums} FROM {_standardize(points)}
        WHERE n > 1 WINDOW fit AS (PARTITION BY grp, target, predictor))"""
    return f"""(SELECT *, y_mean + t0 / s0 AS by_mean, {line_at("x")} AS by_line, {quadratic_at("x")} AS by_quadratic,
        abs(by_line - y) < abs(by_mean - y) - 1e-8 AS line_wins FROM {_solve_normal_equations(leave_one_out_sums)})"""


def score_models(points: str) -> str:
    """Compute training and leave-one-out errors, with one row per group, target, predictor and model."""
    training_errors = f"""(SELECT grp, target, predictor, n,
        [sum(pow(y - y_mean, 2)), sum(pow(y - {line_at("x")}, 2)), sum(pow(y - {quadratic_at("x")}, 2))] AS sse
    FROM {points} JOIN {fit_models(points)} USING (grp, target, predictor) GROUP BY ALL)"""
    loocv_errors = f"""(SELECT grp, target, predictor,
        [avg(pow(y - by_mean, 2)), avg(pow(y - by_line, 2)), avg(pow(y - by_quadratic, 2))] AS mse
    FROM {leave_one_out_predictions(points)} GROUP BY ALL)"""
    return f"""(SELECT grp, target, predictor, n, degree, ['mean', 'linear', 'quadratic'][degree + 1] AS model,
        if(degree = 0, 0, 1 - sse[degree + 1] / nullif(sse[1], 0)) AS r2, sqrt(sse[degree + 1] / n) AS rmse,
        sqrt(mse[degree + 1]) AS loocv_rmse, sqrt(mse[1]) AS baseline_rmse,
        loocv_rmse < baseline_rmse * (1 - 1e-9) AS beats_baseline,
        degree = if(sqrt(mse[3]) < sqrt(mse[2]) * (1 - 1e-9) - 1e-9, 2, 1) AS preferred
    FROM (SELECT *, unnest([0, 1, 2]) AS degree FROM {training_errors} LEFT JOIN {loocv_errors} USING (grp, target, predictor)))"""


def with_imputed_values(table: str, training_table: str | None = None) -> str:
    """Add imputed values as `age_fill`, `net_worth_fill` and `salary_fill`, which are null for observed cells."""

    def impute_from_age(target: str) -> str:
        models = fit_models(training_points(training_table or table, [(target, "age")]))
        return f"""if(t.{target} IS NULL, (SELECT {round_to_cents(line_at('t.age'))} FROM {models} WHERE n >= 4),
            NULL) AS {target}_fill"""

    return f"""(SELECT t.*, if(t.age IS NULL, mean_age, NULL) AS age_fill, {impute_from_age("net_worth")}, {impute_from_age("salary")}
    FROM {table} t LEFT JOIN (SELECT country, avg(age) AS mean_age FROM {table} GROUP BY country) USING (country))"""


def apply_fills_with_flags(table: str) -> str:
    return f"""(SELECT * EXCLUDE (age_fill, net_worth_fill, salary_fill) REPLACE (coalesce(age, age_fill) AS age,
        coalesce(net_worth, net_worth_fill) AS net_worth, coalesce(salary, salary_fill) AS salary),
        age_fill IS NOT NULL AS age_is_low_confidence_imputation, net_worth_fill IS NOT NULL AS networth_is_imputed,
        salary_fill IS NOT NULL AS salary_is_imputed
    FROM {with_imputed_values(table)})"""


QUARTILES = "quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75"
FINITE_RESPONDENTS = f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in MEASURE_NAMES)}) FROM respondents)"
UNPIVOTED_MEASURES = unpivot(FINITE_RESPONDENTS, MEASURE_NAMES)
CLEANED_PEOPLE = cleaned(
    f"(SELECT * FROM people_raw QUALIFY row_number() OVER (PARTITION BY {FIELDS} ORDER BY row_id) = 1)"
)
MERGED_PEOPLE = merged(CLEANED_PEOPLE)
DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM people_feed)"
