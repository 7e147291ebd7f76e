"""DuckDB SQL reference queries for the forecast jobs. Tests run both on the same tables and compare the results."""

_SCORED_CTE = """
judged AS (
    SELECT *, abs(y_obs - y_pred) AS score FROM forecasts WHERE isfinite(y_pred) AND isfinite(y_obs)
),
calib AS (FROM judged WHERE sample_set = 'calib'),
valid AS (FROM judged WHERE sample_set = 'valid')"""

_THRESHOLDS_CTE = f"""{_SCORED_CTE},
scores AS (
    SELECT model_id, list(score ORDER BY score) AS sorted, count(score) AS n,
           count(*) FILTER (forecasts.sample_set = 'calib') - count(score) AS n_skipped,
           unnest([1, 5, 10, 25]) AS pct
    FROM forecasts LEFT JOIN calib USING (forecast_id, model_id)
    GROUP BY model_id
),
thresholds AS (
    SELECT model_id, pct / 100 AS alpha, n, n_skipped, ((n + 1) * (100 - pct) + 99) // 100 AS k,
           coalesce(sorted[k], 'inf'::DOUBLE) AS qhat
    FROM scores
)"""

_PREDICTIONS_CTE = f"""{_THRESHOLDS_CTE},
predictions AS (
    SELECT * REPLACE (CASE WHEN isfinite(y_obs) THEN y_obs END AS y_obs)
    FROM forecasts JOIN thresholds USING (model_id) LEFT JOIN model_catalog USING (model_id)
    WHERE isfinite(y_pred)
)"""

_DECILES_CTE = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY y_pred, forecast_id) - 1 AS r,
           count(*) OVER (PARTITION BY model_id) AS total
    FROM valid
),
deciles AS (SELECT *, greatest(0, ceil(10 * r / greatest(total - 1, 1)) - 1)::INT AS bin_no FROM ranked)"""

_TRIALS_CTE = f"""{_SCORED_CTE},
pooled AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY forecast_id) - 1 AS r
    FROM judged WHERE sample_set IN ('calib', 'valid')
),
widths AS (
    SELECT model_id, r // 110 AS sample_idx, (list(score ORDER BY score) FILTER (r % 110 < 100))[91] AS qhat
    FROM pooled GROUP BY 1, 2 HAVING count(*) = 110
),
trials AS (
    SELECT w.model_id, sample_idx, qhat,
           count(*) FILTER (r % 110 >= 100 AND y_obs BETWEEN y_pred - qhat AND y_pred + qhat) AS num_covered
    FROM widths w JOIN pooled p ON p.model_id = w.model_id AND r // 110 = sample_idx
    GROUP BY ALL
)"""

_QHAT_90_EXPR = (
    "coalesce(list(score ORDER BY score)[(9 * count(score) + 18) // 10], 'inf'::DOUBLE)"
)

_OUTCOMES_CTE = """
outcomes AS (
    SELECT forecast_id, y_obs AS outcome FROM late_outcomes WHERE isfinite(y_obs)
    QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY observed_at DESC, y_obs DESC) = 1
)"""

REGRESSION_THRESHOLDS_SQL = f"WITH {_THRESHOLDS_CTE} FROM thresholds"

PREDICTION_INTERVALS_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT forecast_id, model_id, y_pred, y_obs, y_pred - qhat AS lb, y_pred + qhat AS ub,
       y_obs BETWEEN lb AND ub AS is_covered
FROM predictions WHERE alpha = 0.25 AND sample_set IN ('valid', 'live')"""

NONNEGATIVE_INTERVALS_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT forecast_id, model_id, y_pred, y_obs, greatest(0, y_pred - qhat) AS lb, y_pred + qhat AS ub,
       y_obs BETWEEN lb AND ub AS is_covered
FROM predictions WHERE alpha = 0.01 AND nonnegative AND sample_set IN ('valid', 'live')"""

MULTI_ALPHA_INTERVALS_SQL = f"""
WITH {_PREDICTIONS_CTE}
SELECT forecast_id, alpha, model_id, y_pred,
       greatest(y_pred - qhat, CASE WHEN nonnegative THEN 0 END) AS lb,
       greatest(y_pred + qhat, CASE WHEN nonnegative THEN 0 END) AS ub
FROM predictions WHERE sample_set = 'live'"""

FORECAST_RMSE_SQL = f"""
WITH {_SCORED_CTE}
SELECT model_id, sample_set, count(*) AS n_rows, sqrt(avg(score * score)) AS rmse,
       min(y_obs - y_pred) AS min_residual, max(y_obs - y_pred) AS max_residual
FROM judged GROUP BY ALL"""

PREDICTED_VS_OBSERVED_TOTALS_SQL = f"""
WITH {_SCORED_CTE}
SELECT model_id, sample_set, count(*) AS n_rows, sum(y_pred) AS predicted_total, sum(y_obs) AS observed_total
FROM judged WHERE sample_set IN ('train', 'valid') GROUP BY ALL"""

LIFT_TABLE_SQL = f"""
WITH {_SCORED_CTE}, {_DECILES_CTE}
SELECT model_id, bin_no, unnest(['Predicted', 'Observed']) AS measure_name, count(*) AS n_rows,
       unnest([sum(y_pred), sum(y_obs)]) AS total_value
FROM deciles GROUP BY model_id, bin_no"""

INTERVAL_COVERAGE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, alpha, n AS n_calib, qhat, count(*) AS n_valid,
       count(*) FILTER (y_obs BETWEEN y_pred - qhat AND y_pred + qhat) AS n_covered, n_covered / n_valid AS coverage
FROM valid JOIN thresholds USING (model_id) GROUP BY 1, 2, 3, 4"""

INTERVAL_SCORE_AUDIT_SQL = f"""
WITH {_PREDICTIONS_CTE},
intervals AS (
    SELECT model_id, alpha, y_obs, greatest(y_pred - qhat, CASE WHEN nonnegative THEN 0 END) AS lb, y_pred + qhat AS ub
    FROM predictions WHERE sample_set = 'valid' AND y_obs IS NOT NULL
)
SELECT model_id, alpha, count(*) AS n_valid, count(*) FILTER (y_obs BETWEEN lb AND ub) AS n_covered,
       n_covered / n_valid AS coverage, avg(ub - lb) AS mean_width,
       2 / alpha * avg(greatest(lb - y_obs, 0)) AS below_penalty,
       2 / alpha * avg(greatest(y_obs - ub, 0)) AS above_penalty,
       mean_width + below_penalty + above_penalty AS interval_score
FROM intervals GROUP BY model_id, alpha"""

COVERED_COUNT_VS_LAW_SQL = f"""
WITH counts AS (
    SELECT *, n_valid AS m, (3 * n_calib + 6) // 4 AS a, n_calib + 1 - a AS b
    FROM ({INTERVAL_COVERAGE_SQL}) WHERE alpha = 0.25
),
terms AS (
    SELECT model_id, j, exp(lgamma(m + 1) - lgamma(j + 1) - lgamma(m - j + 1) + lgamma(j + a) + lgamma(m - j + b)
                            - lgamma(m + a + b) - lgamma(a) - lgamma(b) + lgamma(a + b)) AS p
    FROM (SELECT *, unnest(range(n_covered + 1)) AS j FROM counts WHERE b > 0)
),
law AS (SELECT model_id, arg_max(p, j) AS pmf, sum(p) AS tail FROM terms GROUP BY model_id)
SELECT model_id, n_calib, n_valid, n_covered, b > 0 AS law_applies,
       CASE WHEN b > 0 THEN m * a / (n_calib + 1) END AS expected_covered,
       IF(pmf < 1e-100, 0, pmf) AS theory_pmf, IF(tail < 1e-100, 0, tail) AS lower_tail
FROM counts LEFT JOIN law USING (model_id)"""

COVERAGE_BY_PREDICTION_DECILE_SQL = f"""
WITH {_THRESHOLDS_CTE}, {_DECILES_CTE}
SELECT model_id, bin_no, min(y_pred) AS min_pred, max(y_pred) AS max_pred, count(*) AS n_valid,
       count(*) FILTER (y_obs < y_pred - qhat) AS n_below, count(*) FILTER (y_obs > y_pred + qhat) AS n_above,
       (n_valid - n_below - n_above) / n_valid AS coverage
FROM deciles JOIN thresholds USING (model_id) WHERE alpha = 0.1 GROUP BY 1, 2"""

REGION_CONDITIONAL_COVERAGE_SQL = f"""
WITH {_THRESHOLDS_CTE},
zones AS (
    SELECT z.model_id, z.region_code, count(score) AS n_calib, {_QHAT_90_EXPR} AS own
    FROM (SELECT DISTINCT model_id, region_code FROM valid) z
    LEFT JOIN calib c ON c.model_id = z.model_id AND c.region_code IS NOT DISTINCT FROM z.region_code
    GROUP BY 1, 2
)
SELECT z.model_id, z.region_code, n_calib, count(*) AS n_valid, qhat AS qhat_marginal, own AS qhat_region,
       avg((y_obs BETWEEN y_pred - qhat AND y_pred + qhat)::INT) AS coverage_marginal,
       avg((y_obs BETWEEN y_pred - own AND y_pred + own)::INT) AS coverage_region
FROM valid v
JOIN zones z ON v.model_id = z.model_id AND v.region_code IS NOT DISTINCT FROM z.region_code
JOIN thresholds t ON t.model_id = z.model_id AND alpha = 0.1
GROUP BY ALL"""

MONTHLY_RECALIBRATION_BACKTEST_SQL = f"""
WITH {_SCORED_CTE},
dated AS (SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM valid),
months AS (SELECT DISTINCT model_id, month_start FROM dated),
recent AS (
    SELECT m.model_id, month_start, {_QHAT_90_EXPR} AS qhat_recent
    FROM months m LEFT JOIN calib c
      ON c.model_id = m.model_id AND date_diff('month', c.scored_at, month_start) = 1
    GROUP BY 1, 2
),
history AS (
    SELECT m.model_id, month_start, {_QHAT_90_EXPR} AS qhat_history
    FROM months m LEFT JOIN calib c ON c.model_id = m.model_id AND c.scored_at < month_start
    GROUP BY 1, 2
)
SELECT model_id, month_start, count(*) AS n_valid, qhat_recent, qhat_history,
       avg((y_obs BETWEEN y_pred - qhat_recent AND y_pred + qhat_recent)::INT) AS coverage_recent,
       avg((y_obs BETWEEN y_pred - qhat_history AND y_pred + qhat_history)::INT) AS coverage_history
FROM dated JOIN recent USING (model_id, month_start) JOIN history USING (model_id, month_start)
GROUP BY ALL"""

BACKTEST_FIXED_MODEL_SQL = f"WITH {_TRIALS_CTE} FROM trials"

WIDTH_VS_COVERAGE_SQL = f"""
WITH {_TRIALS_CTE}
SELECT model_id, num_covered, count(*) AS n_trials,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id) AS observed_pmf,
       min(qhat) AS min_qhat, avg(qhat) AS avg_qhat, max(qhat) AS max_qhat
FROM trials GROUP BY 1, 2"""

BACKTEST_VS_LAW_SQL = f"""
WITH {_TRIALS_CTE},
spans AS (SELECT model_id, unnest(range(min(num_covered), max(num_covered) + 1)) AS j FROM trials GROUP BY model_id)
SELECT model_id, j AS num_covered, count(*) FILTER (trials.num_covered = j) AS n_trials,
       n_trials / count(*) AS observed_pmf,
       exp(lgamma(11) - lgamma(j + 1) - lgamma(11 - j) + lgamma(j + 91) + lgamma(20 - j) - lgamma(111)
           - lgamma(91) - lgamma(10) + lgamma(101)) AS theory_pmf
FROM spans JOIN trials USING (model_id) GROUP BY model_id, j"""

THRESHOLD_TABLE_REFRESH_SQL = f"""
WITH {_SCORED_CTE}, {_OUTCOMES_CTE},
merged AS (
    SELECT model_id, score FROM calib
    UNION ALL
    SELECT model_id, abs(outcome - y_pred) FROM forecasts JOIN outcomes USING (forecast_id)
    WHERE sample_set = 'live' AND isfinite(y_pred)
),
earlier AS (SELECT model_id, count(*) AS n, {_QHAT_90_EXPR} AS qhat_before FROM calib GROUP BY model_id),
later AS (SELECT model_id, count(*) AS n_after, {_QHAT_90_EXPR} AS qhat_after FROM merged GROUP BY model_id)
SELECT model_id, coalesce(n, 0) AS n_before, qhat_before, n_after, qhat_after,
       CASE WHEN n IS NULL THEN 'inserted' WHEN n_after > n THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM later LEFT JOIN earlier USING (model_id)"""

STREAM_PREDICTION_INTERVALS_SQL = f"""
WITH {_PREDICTIONS_CTE},
bounds AS (
    SELECT forecast_id, y_pred, greatest(y_pred - qhat, CASE WHEN nonnegative THEN 0 END) AS lb, y_pred + qhat AS ub
    FROM predictions WHERE alpha = 0.01
)
SELECT forecast_id, model_id, scored_at, bounds.y_pred, lb, ub
FROM forecasts LEFT JOIN bounds USING (forecast_id) WHERE sample_set = 'live'"""

STREAM_WEEKLY_COVERAGE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS n_valid,
       count(*) FILTER (y_obs BETWEEN y_pred - qhat AND y_pred + qhat) AS n_covered, n_covered / n_valid AS coverage
FROM valid JOIN thresholds USING (model_id) WHERE alpha = 0.1 GROUP BY 1, 2"""

STREAM_OUTCOME_COVERAGE_SQL = f"""
WITH {_PREDICTIONS_CTE}, {_OUTCOMES_CTE}
SELECT model_id, count(*) AS n_live, count(outcome) AS n_observed,
       count(*) FILTER (outcome BETWEEN y_pred - qhat AND y_pred + qhat) AS n_covered,
       n_covered / nullif(n_observed, 0) AS coverage
FROM predictions LEFT JOIN outcomes USING (forecast_id) WHERE alpha = 0.1 AND sample_set = 'live' GROUP BY model_id"""

COVARIATE_SHIFT_INTERVALS_SQL = f"""
WITH {_SCORED_CTE},
live AS (FROM forecasts WHERE sample_set = 'live' AND isfinite(y_pred)),
zones AS (
    SELECT model_id, [region_code] AS zone, count(score) AS c,
           (1000000 * (count(*) - c + 1) + c) // (c + 1) AS units, sum(c * units) OVER (PARTITION BY model_id) AS total
    FROM (FROM calib UNION ALL BY NAME FROM live) GROUP BY 1, 2
),
masses AS (
    SELECT model_id, score, sum(units) OVER (PARTITION BY model_id ORDER BY score) AS mass
    FROM (SELECT *, [region_code] AS zone FROM calib) JOIN zones USING (model_id, zone)
),
widths AS (
    SELECT zones.model_id, zone, units / 1000000 AS zone_weight, coalesce(min(score), 'inf'::DOUBLE) AS qhat
    FROM zones LEFT JOIN masses ON masses.model_id = zones.model_id AND 10 * mass >= 9 * (total + units)
    GROUP BY 1, 2, 3
)
SELECT forecast_id, model_id, region_code, y_pred, zone_weight, qhat, y_pred - qhat AS lb, y_pred + qhat AS ub
FROM (SELECT *, [region_code] AS zone FROM live) JOIN widths USING (model_id, zone)"""

OUTCOME_OUTLIER_SCREEN_SQL = f"""
WITH {_SCORED_CTE}, {_OUTCOMES_CTE},
cases AS (
    SELECT forecast_id, model_id, outcome, abs(outcome - y_pred) AS score
    FROM forecasts JOIN outcomes USING (forecast_id) WHERE sample_set = 'live' AND isfinite(y_pred)
),
counted AS (
    SELECT *, 1 + count(*) FILTER (outcome IS NULL) OVER (PARTITION BY model_id ORDER BY score DESC) AS as_large,
           1 + count(*) FILTER (outcome IS NULL) OVER (PARTITION BY model_id) AS among
    FROM (FROM cases UNION ALL BY NAME SELECT model_id, score FROM calib)
),
ranked AS (
    SELECT *, as_large / among AS p_value, count(*) OVER (PARTITION BY model_id) AS m,
           count(*) OVER (PARTITION BY model_id ORDER BY as_large) AS r
    FROM counted WHERE outcome IS NOT NULL
)
SELECT forecast_id, model_id, outcome, score, p_value, min(p_value * m / r) OVER no_smaller AS adjusted_p,
       bool_or(4::HUGEINT * as_large * m <= among::HUGEINT * r) OVER no_smaller AS is_flagged
FROM ranked WINDOW no_smaller AS (PARTITION BY model_id ORDER BY as_large DESC)"""

EXCHANGEABILITY_AUDIT_SQL = f"""
WITH {_SCORED_CTE},
dated AS (
    SELECT model_id, score, date_trunc('month', scored_at)::DATE AS own_month
    FROM judged WHERE sample_set IN ('calib', 'valid')
),
gaps AS (
    SELECT model_id, month_start,
           count(*) FILTER (own_month = month_start) OVER tested AS n_month,
           count(*) FILTER (own_month < month_start) OVER tested AS n_earlier,
           count(*) FILTER (own_month < month_start) OVER up_to_here / n_earlier
           - count(*) FILTER (own_month = month_start) OVER up_to_here / n_month AS gap
    FROM dated JOIN (SELECT DISTINCT model_id, own_month AS month_start FROM dated) USING (model_id)
    WINDOW tested AS (PARTITION BY model_id, month_start),
           up_to_here AS (PARTITION BY model_id, month_start ORDER BY score)
)
SELECT model_id, month_start, n_month, n_earlier, max(abs(gap)) AS max_gap, max(gap) AS growth_gap,
       1.628 * sqrt(1 / n_month + 1 / n_earlier) AS critical_gap, max_gap > critical_gap AS has_drift
FROM gaps WHERE n_earlier > 0 GROUP BY 1, 2, 3, 4"""
