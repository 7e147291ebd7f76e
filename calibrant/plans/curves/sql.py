"""DuckDB reference queries for the curve jobs. Tests run both on the same tables and compare the results."""

_POINTS_CTE = "points AS (FROM curve_points WHERE isfinite(x) AND isfinite(y))"

# Fit a least-squares quadratic to each trial's training points by regressing on x and x squared.
_QUADRATIC_CTE = """
moments AS (
    SELECT trial, avg(x) AS mx, avg(x * x) AS mq, avg(y) AS my, var_pop(x) AS xx, var_pop(x * x) AS qq,
           covar_pop(x, x * x) AS xq, covar_pop(x, y) AS xy, covar_pop(x * x, y) AS qy
    FROM roles WHERE sample_set = 'train' GROUP BY trial HAVING count(DISTINCT x) >= 3
),
quadratic AS (
    SELECT trial, (xy * qq - qy * xq) / (xx * qq - xq * xq) AS b1, (qy * xx - xy * xq) / (xx * qq - xq * xq) AS b2,
           my - b1 * mx - b2 * mq AS b0
    FROM moments
),
fitted AS (
    SELECT *, b0 + b1 * x + b2 * x * x AS y_pred, abs(y - y_pred) AS score FROM roles JOIN quadratic USING (trial)
)"""

_SINGLE_FIT_CTE = f"""{_POINTS_CTE},
roles AS (SELECT *, 0 AS trial FROM points), {_QUADRATIC_CTE},
threshold AS (
    SELECT 0 AS trial, coalesce(list(score ORDER BY score)[(3 * count(*) + 6) // 4], 'inf'::DOUBLE) AS qhat
    FROM fitted WHERE sample_set = 'calib'
)"""

CURVE_CONFORMAL_INTERVALS_SQL = f"""
WITH {_SINGLE_FIT_CTE}
SELECT point_id, x, y AS y_obs, y_pred, qhat, y_pred - qhat AS lb, y_pred + qhat AS ub,
       y BETWEEN lb AND ub AS is_covered
FROM fitted JOIN threshold USING (trial) WHERE sample_set = 'valid'"""

PREDICTION_BAND_GRID_SQL = f"""
WITH {_SINGLE_FIT_CTE},
grid AS (
    SELECT trial, min(x) AS lo, max(x) AS hi, unnest(range(100))::INT AS grid_no
    FROM roles WHERE sample_set = 'valid' GROUP BY trial
)
SELECT grid_no, lo + (hi - lo) * grid_no / 99 AS x, b0 + b1 * x + b2 * x * x AS y_pred,
       y_pred - qhat AS lb, y_pred + qhat AS ub
FROM grid JOIN quadratic USING (trial) JOIN threshold USING (trial)"""

CURVE_COVERAGE_TRIALS_SQL = f"""
WITH {_SINGLE_FIT_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY point_id) - 1 AS r FROM fitted WHERE sample_set != 'train'),
widths AS (
    SELECT r // 110 AS sample_idx, (list(score ORDER BY score) FILTER (r % 110 < 100))[91] AS qhat
    FROM numbered GROUP BY 1 HAVING count(*) = 110
)
SELECT sample_idx, qhat, count(*) FILTER (r % 110 >= 100 AND y BETWEEN y_pred - qhat AND y_pred + qhat) AS num_covered
FROM widths JOIN numbered ON r // 110 = sample_idx GROUP BY ALL"""

_THEORY_COMPARISON_QUERY = """
counts AS (SELECT list(num_covered) AS seen FROM trials WHERE num_covered IS NOT NULL)
SELECT j AS num_covered, len([c FOR c IN seen IF c = j]) AS n_trials, n_trials / len(seen) AS observed_pmf,
       exp(lgamma(11) - lgamma(j + 1) - lgamma(11 - j) + lgamma(j + 91) + lgamma(20 - j) - lgamma(111)
           - lgamma(91) - lgamma(10) + lgamma(101)) AS theory_pmf
FROM (SELECT seen, unnest(range(list_min(seen), list_max(seen) + 1)) AS j FROM counts)"""

CURVE_COVERAGE_STUDY_SQL = (
    f"WITH trials AS ({CURVE_COVERAGE_TRIALS_SQL}), {_THEORY_COMPARISON_QUERY}"
)

BACKTEST_REFIT_SQL = f"""
WITH {_POINTS_CTE},
numbered AS (SELECT x, y, row_number() OVER (ORDER BY point_id) - 1 AS r FROM points),
roles AS (SELECT x, y, r // 210 AS trial, ['train', 'calib', 'valid'][r % 210 // 100 + 1] AS sample_set FROM numbered),
{_QUADRATIC_CTE},
widths AS (SELECT trial, list(score ORDER BY score)[91] AS qhat FROM fitted WHERE sample_set = 'calib' GROUP BY trial),
verdicts AS (
    SELECT trial, qhat, count(*) FILTER (y BETWEEN y_pred - qhat AND y_pred + qhat) AS num_covered
    FROM fitted JOIN widths USING (trial) WHERE sample_set = 'valid' GROUP BY ALL
)
SELECT trial AS sample_idx, qhat, num_covered
FROM (SELECT trial FROM roles GROUP BY trial HAVING count(*) = 210) LEFT JOIN verdicts USING (trial)"""

REFIT_COVERAGE_STUDY_SQL = (
    f"WITH trials AS ({BACKTEST_REFIT_SQL}), {_THEORY_COMPARISON_QUERY}"
)
