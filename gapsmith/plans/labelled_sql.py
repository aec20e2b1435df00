"""DuckDB SQL queries defining the expected results of the labelled dataset jobs."""

from gapsmith.plans import people_sql as sql

_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
_RECORD_COLUMNS = ", ".join([*_FEATURES, "species"])

ALIGN_FEATURES_LABELS = f"""
SELECT row_id, {", ".join(f"{sql.finite_or_null(name)} AS {name}" for name in _FEATURES)}, species,
    f.row_id IS NOT NULL AS has_features, l.row_id IS NOT NULL AS has_label
FROM flower_features f FULL JOIN flower_labels l USING (row_id)
"""

_LABELLED_CELLS = sql.unpivot(
    f"(SELECT * FROM ({ALIGN_FEATURES_LABELS}) WHERE has_features AND species IS NOT NULL)",
    _FEATURES,
)

VARIABLE_CATALOG = "SELECT * FROM " + sql.union(
    f"""SELECT '{name}' AS column_name, '{role}' AS column_role, '{data_type}' AS data_type,
        '{data_type}' = 'double' AS is_numeric,
        count(*) AS n_rows, count({name}) AS n_present, n_rows - n_present AS n_missing, n_missing > 0 AS has_missing
    FROM ({ALIGN_FEATURES_LABELS})"""
    for name, role, data_type in [
        *((name, "feature", "double") for name in _FEATURES),
        ("species", "target", "string"),
    ]
)

_NUMBERED_RECORDS = f"(SELECT row_number() OVER (ORDER BY row_id) - 1 AS record_no, * FROM ({ALIGN_FEATURES_LABELS}))"

SPLIT_LABELLED_TABLE = f"""
SELECT record_no, column_name, 'features' AS table_name, row_id, v AS number_value, NULL::VARCHAR AS text_value
FROM {sql.unpivot(_NUMBERED_RECORDS, _FEATURES)}
UNION ALL SELECT record_no, 'species', 'targets', row_id, NULL, species FROM {_NUMBERED_RECORDS}
"""

EXPLORE_LABELLED_TABLE = f"""
SELECT species, column_name AS feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    {sql.QUARTILES}, max(v) AS max_value
FROM {_LABELLED_CELLS} GROUP BY ALL
"""

LABELLED_DUPLICATE_REPORT = f"""
SELECT species, count(*) AS n_rows, count(*) - count(DISTINCT ({_RECORD_COLUMNS})) AS duplicate_rows,
    min(row_id) AS first_row_id, count(species) OVER () AS n_classes
FROM ({ALIGN_FEATURES_LABELS}) GROUP BY species
"""

DUPLICATE_GROUPS = f"""
SELECT row_id, {_RECORD_COLUMNS}, count(*) OVER copies AS n_copies, min(row_id) OVER copies AS first_row_id
FROM ({ALIGN_FEATURES_LABELS}) WHERE has_features WINDOW copies AS (PARTITION BY {_RECORD_COLUMNS}) QUALIFY n_copies > 1
"""

PAIR_GRID = f"""
WITH binned AS (
    SELECT row_id, species, column_name, list_position({_FEATURES}, column_name) AS place,
        min(v) OVER feature AS lo, max(v) OVER feature AS hi,
        if(lo = hi, 0, least(floor(20 * (v - lo) / (hi - lo)), 19))::INT AS bin
    FROM {_LABELLED_CELLS} WHERE v IS NOT NULL WINDOW feature AS (PARTITION BY column_name))
SELECT x.column_name AS feature_x, y.column_name AS feature_y, x.species, x.bin AS bin_x, y.bin AS bin_y,
    count(*) AS n_rows
FROM binned x JOIN binned y ON x.row_id = y.row_id AND x.place < y.place GROUP BY ALL
"""

CLASS_DENSITY = f"""
WITH known AS (
    SELECT column_name AS feature, species, v, count(*) OVER (PARTITION BY column_name) AS total
    FROM {_LABELLED_CELLS} WHERE v IS NOT NULL),
classes AS (
    SELECT feature, species, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
        min(v) - 3 * bandwidth AS lo, max(v) + 3 * bandwidth AS hi
    FROM known GROUP BY feature, species HAVING min(v) < max(v)),
grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM classes)),
curves AS (
    SELECT feature, species, point_no, x, bandwidth,
        sum(exp(-0.5 * pow((x - v) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()) * total)) AS density
    FROM grid JOIN known USING (feature, species) GROUP BY ALL)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""
