"""DuckDB reference SQL for the results of ``plans.vectors`` that do not depend on training."""

_LAYERS = ",".join(
    f"""
{layer_name} AS MATERIALIZED (
    SELECT vector_id, split, cells,
           list(1 / (1 + exp(-bias - list_dot_product(outputs, incoming))) ORDER BY j) AS outputs
    FROM {input_cte} JOIN units ON layer_name = '{layer_name}' GROUP BY vector_id, split, cells)"""
    for input_cte, layer_name in [
        ("usable", "encoder_1"),
        ("encoder_1", "encoder_2"),
        ("encoder_2", "decoder_1"),
        ("decoder_1", "decoder_2"),
    ]
)

_STATUS = """
CASE WHEN features IS NULL THEN 'missing'
     WHEN len(features) <> 64 THEN 'wrong_width'
     WHEN len(list_filter(features, lambda x: isfinite(x))) < 64 THEN 'bad_cell'
     WHEN list_min(features) < 0 OR list_max(features) > 1 THEN 'out_of_range' ELSE 'ok' END"""

_USABLE = f"""
SELECT vector_id, split, CAST(features AS DOUBLE[]) AS cells
FROM session_vectors WHERE {_STATUS} IN ('ok', 'out_of_range')"""


def _reconstruction_ctes(vectors_sql: str) -> str:
    return f"""
usable AS MATERIALIZED (SELECT *, cells AS outputs FROM ({vectors_sql})),
units AS MATERIALIZED (
    SELECT layer_name, j, bias, list(weight ORDER BY i) AS incoming
    FROM (SELECT layer_name, unnest(biases) AS bias, unnest(range(len(biases))) AS j FROM autoencoder_weights)
    JOIN (
        SELECT *, i % m AS j
        FROM (
            SELECT layer_name, len(biases) AS m, unnest(weights) AS weight, unnest(range(len(weights))) AS i
            FROM autoencoder_weights)
    ) USING (layer_name, j) GROUP BY ALL),{_LAYERS},
errors AS (
    SELECT *, list_transform(cells, lambda x, i: abs(x - outputs[i])) AS gaps, list_distance(cells, outputs) / 8 AS rmse
    FROM decoder_2)"""


RECONSTRUCTION = _reconstruction_ctes(_USABLE)

_REAL_AND_SYNTHETIC = f"""
SELECT vector_id, unnest(['real', 'planted']) AS split, unnest([cells, cells[:32] || next_cells[33:]]) AS cells
FROM (
    SELECT *, coalesce(lead(cells) OVER by_id, first_value(cells) OVER by_id) AS next_cells
    FROM ({_USABLE}) WHERE split = 'test' WINDOW by_id AS (ORDER BY vector_id))"""

DETECTION_CURVE = f"""
WITH {_reconstruction_ctes(_REAL_AND_SYNTHETIC)},
rounded AS MATERIALIZED (SELECT split = 'planted' AS is_planted, round(rmse, 9) AS rmse FROM errors)
SELECT CAST(percent_no AS INTEGER) AS threshold_pct, count(*) FILTER (NOT is_planted) AS n_real,
       count(*) FILTER (is_planted AND rmse > percent_no / 100) AS n_caught,
       count(*) FILTER (NOT is_planted AND rmse > percent_no / 100) AS n_false,
       (SELECT avg(sign(a.rmse - b.rmse) + 1) / 2 FROM rounded a, rounded b WHERE a.is_planted > b.is_planted) AS auc
FROM rounded, range(101) thresholds(percent_no) GROUP BY percent_no
"""

VECTOR_STATUSES = f"""
SELECT split, {_STATUS} AS status, count(*) AS n_vectors, CAST(min(len(features)) AS INTEGER) AS min_width,
       CAST(max(len(features)) AS INTEGER) AS max_width
FROM session_vectors GROUP BY ALL
"""

ENCODINGS = (
    f"WITH {RECONSTRUCTION} SELECT vector_id, split, outputs AS encoding FROM encoder_2"
)

RECONSTRUCTIONS = f"""
WITH {RECONSTRUCTION}
SELECT vector_id, outputs AS reconstruction, list_max(gaps) AS max_gap FROM errors WHERE split = 'test'
"""

TEST_ERRORS = (
    f"WITH {RECONSTRUCTION} SELECT vector_id, rmse FROM errors WHERE split = 'test'"
)

TRAINING_ERRORS = (
    f"WITH {RECONSTRUCTION} SELECT vector_id, rmse FROM errors WHERE split = 'train'"
)

ERRORS_BY_SPLIT = f"""
WITH {RECONSTRUCTION}
SELECT split, count(*) AS n_vectors, avg(rmse) AS mean_rmse, max(rmse) AS max_rmse, avg(rmse * rmse) AS loss
FROM errors GROUP BY split
"""

OUTLIERS = f"""
WITH {RECONSTRUCTION}
SELECT vector_id, split, rmse, CAST(list_position(gaps, list_max(gaps)) - 1 AS INTEGER) AS worst_cell
FROM errors WHERE rmse > 0.2
"""

# Each test vector's distance from the mean training vector.
MEAN_BASELINE_ERRORS = f"""
WITH usable AS ({_USABLE}),
means AS (
    SELECT i, avg(x) AS mean
    FROM (SELECT unnest(cells) AS x, unnest(range(64)) AS i FROM usable WHERE split = 'train') GROUP BY i)
SELECT vector_id, list_distance(cells, (SELECT list(mean ORDER BY i) FROM means)) / 8 AS plain_rmse
FROM usable WHERE split = 'test'
"""
