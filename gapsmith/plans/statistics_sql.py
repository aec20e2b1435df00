"""DuckDB reference queries for the descriptive statistics jobs."""

from gapsmith.plans import people_sql as sql

_MOMENTS = "count(v) AS n, avg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS std, stddev_pop(v) AS std_pop"

DESCRIBE_PEOPLE = f"""
SELECT column_name AS measure, {_MOMENTS}, min(v) AS min_value, {sql.QUARTILES}, max(v) AS max_value
FROM (SELECT unnest({list(sql.MEASURE_NAMES)}) AS column_name) LEFT JOIN {sql.UNPIVOTED_MEASURES} USING (column_name)
GROUP BY column_name
"""

DESCRIBE_BY_SEGMENT = f"""
SELECT segment_id, column_name AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    {sql.QUARTILES}, max(v) AS max_value
FROM {sql.UNPIVOTED_MEASURES} WHERE segment_id IS NOT NULL GROUP BY ALL
"""

_LINEITEM_NUMERIC_COLUMNS = [
    "l_orderkey",
    "l_partkey",
    "l_suppkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
]
_TEXT_SUMMARIES = sql.union(
    f"""SELECT '{c}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n, count(*) AS n_distinct,
        first(v ORDER BY k DESC, v) AS top_value, max(k) AS top_count
    FROM (SELECT {c} AS v, count(*) AS k FROM lineitem WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in ["l_returnflag", "l_linestatus"]
)
_NUMERIC_SUMMARIES = sql.union(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
        {sql.QUARTILES}, max(v) AS max_value FROM (SELECT {sql.finite_or_null(f"{c}::DOUBLE")} AS v FROM lineitem)"""
    for c in _LINEITEM_NUMERIC_COLUMNS
)
DESCRIBE_MIXED_TABLE = f"SELECT * FROM {_TEXT_SUMMARIES} UNION ALL BY NAME SELECT * FROM {_NUMERIC_SUMMARIES}"

MOMENTS = f"""
SELECT segment_id, column_name AS measure, {_MOMENTS}, min(v) AS min_value, max(v) AS max_value
FROM {sql.UNPIVOTED_MEASURES} WHERE segment_id IS NOT NULL GROUP BY ALL
"""

GROUP_STATS = f"""
SELECT country, column_name AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, max(v) AS max_value
FROM {sql.UNPIVOTED_MEASURES} WHERE country IS NOT NULL GROUP BY ALL
"""

CORR_COV_MATRIX = "SELECT * FROM " + sql.union(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, covar_samp({a}, {b}) AS covariance,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM respondents WHERE isfinite({a}) AND isfinite({b})"""
    for a in sql.MEASURE_NAMES
    for b in sql.MEASURE_NAMES
)

BOX_STATS = f"""
WITH known AS (SELECT column_name AS measure, v FROM {sql.UNPIVOTED_MEASURES} WHERE v IS NOT NULL),
boxes AS (
    SELECT measure, {sql.QUARTILES}, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
    FROM known GROUP BY measure)
SELECT measure, count(*) AS n, q25, q50, q75, least(q25, min(v) FILTER (v >= low)) AS whisker_low,
    greatest(q75, max(v) FILTER (v <= high)) AS whisker_high,
    count(*) FILTER (v < low) AS outliers_low, count(*) FILTER (v > high) AS outliers_high
FROM known JOIN boxes USING (measure) GROUP BY measure, q25, q50, q75
"""

HISTOGRAM = f"""
WITH known AS (SELECT column_name AS measure, v FROM {sql.UNPIVOTED_MEASURES} WHERE v IS NOT NULL),
ranges AS (SELECT measure, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
    FROM known GROUP BY measure),
counts AS (
    SELECT measure, least(floor(40 * (v - lo) / (hi - lo)), 39)::INT AS bin_no, count(*) AS n
    FROM known JOIN ranges USING (measure) GROUP BY ALL)
SELECT measure, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (measure, bin_no)
"""
