"""DuckDB reference queries for the classifier jobs. Tests run both on the same tables and compare the results."""

_USABLE_CTE = """
well_formed AS (
    FROM class_scores JOIN model_catalog USING (model_id)
    WHERE len(class_labels) > 0 AND len(probs) = len(class_labels)
      AND len([p FOR p IN probs IF p >= 0 AND p <= 1]) = len(probs)
),
usable AS (
    SELECT *, 1 - probs[y_true + 1] AS score, list_position(probs, list_max(probs)) - 1 AS best
    FROM well_formed WHERE y_true >= 0 AND y_true < len(probs)
),
calib AS (FROM usable WHERE sample_set = 'calib'),
valid AS (FROM usable WHERE sample_set = 'valid'),
label_list AS (
    SELECT model_id, unnest(range(len(class_labels)))::INT AS y_true, unnest(class_labels) AS label_name
    FROM model_catalog
)"""

_THRESHOLDS_CTE = f"""{_USABLE_CTE},
scores AS (
    SELECT m.model_id, list(score ORDER BY score) AS sorted, count(score) AS n,
           count(s.case_id) - count(score) AS n_skipped, unnest([1, 5, 10, 25]) AS pct
    FROM model_catalog m
    LEFT JOIN class_scores s ON s.model_id = m.model_id AND s.sample_set = 'calib'
    LEFT JOIN calib c ON c.case_id = s.case_id
    WHERE len(m.class_labels) > 0 GROUP BY m.model_id
),
thresholds AS (
    SELECT model_id, pct / 100 AS alpha, n, n_skipped, ((n + 1) * (100 - pct) + 99) // 100 AS k,
           coalesce(sorted[k], 1) AS qhat
    FROM scores
),
sets AS (
    SELECT *, list_where(class_labels, [1 - p <= qhat FOR p IN probs]) AS pred_set, score <= qhat AS covered
    FROM valid JOIN thresholds USING (model_id)
),
label_thresholds AS (
    SELECT model_id, y_true, label_name, count(score) AS n, (9 * count(score) + 18) // 10 AS k,
           coalesce(list(score ORDER BY score)[k], 1) AS qhat
    FROM label_list LEFT JOIN calib USING (model_id, y_true) GROUP BY 1, 2, 3
)"""

_BATCHES_CTE = f"""{_USABLE_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY case_id) - 1 AS r FROM calib),
batch_thresholds AS (
    SELECT model_id, calib_size, r // calib_size AS batch_no,
           list(score ORDER BY score)[(9 * calib_size + 18) // 10] AS qhat
    FROM (SELECT *, unnest([10, 100, 1000, 10000]) AS calib_size FROM numbered)
    GROUP BY 1, 2, 3 HAVING count(*) = calib_size
)"""

CLASS_SIZES_SQL = f"""
WITH {_USABLE_CTE}
SELECT model_id, y_true AS label_code, label_name,
       count(*) FILTER (sample_set = 'calib') AS n_calib, count(*) FILTER (sample_set = 'valid') AS n_valid
FROM label_list LEFT JOIN usable USING (model_id, y_true) GROUP BY ALL"""

CLASSIFIER_ACCURACY_SQL = f"""
WITH {_USABLE_CTE}
SELECT model_id, sample_set, count(*) AS n_rows, count(*) FILTER (best = y_true) AS n_correct,
       n_correct / n_rows AS accuracy
FROM usable GROUP BY 1, 2"""

CLASSIFIER_THRESHOLDS_SQL = f"WITH {_THRESHOLDS_CTE} FROM thresholds"

PER_LABEL_THRESHOLDS_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, y_true AS label_code, label_name, n, k, qhat, 1 - qhat AS prob_cutoff FROM label_thresholds"""

PREDICTION_SET_SUMMARY_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT case_id, model_id, [round_even(p * 1000, 0) / 1000 FOR p IN probs] AS rounded_probs,
       class_labels[best + 1] AS pred_label, pred_set, class_labels[y_true + 1] AS true_label,
       len(pred_set) AS pred_set_size, covered AS y_true_in_set
FROM sets WHERE alpha = 0.05"""

PER_LABEL_PREDICTION_SETS_SQL = f"""
WITH {_THRESHOLDS_CTE},
own AS (SELECT model_id, list(qhat ORDER BY y_true) AS qhats FROM label_thresholds GROUP BY model_id)
SELECT case_id, model_id, [1 - p <= qhats[j] FOR p, j IN probs] AS pred_mask,
       list_where(class_labels, pred_mask) AS pred_set
FROM well_formed JOIN own USING (model_id) WHERE sample_set IN ('valid', 'live')"""

SET_COVERAGE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, alpha, qhat, count(*) AS n_valid, count(*) FILTER (covered) AS n_covered,
       count(*) FILTER (len(pred_set) = 0) AS n_empty, n_covered / n_valid AS coverage,
       avg(len(pred_set)) AS avg_set_size
FROM sets GROUP BY 1, 2, 3"""

COVERAGE_BY_SET_SIZE_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, len(pred_set) AS pred_set_size, count(*) AS n_valid,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id) AS frac,
       avg(covered::INT) AS coverage, avg((best = y_true)::INT) AS accuracy
FROM sets WHERE alpha = 0.05 GROUP BY 1, 2"""

COMPARE_CALIBRATIONS_SQL = f"""
WITH {_THRESHOLDS_CTE},
variants AS (
    SELECT model_id, y_true, label_name, l.n AS n_calib,
           unnest(['marginal', 'per_label']) AS calibration, unnest([t.qhat, l.qhat]) AS qhat
    FROM label_thresholds l JOIN thresholds t USING (model_id) WHERE alpha = 0.1
),
lists AS (SELECT model_id, calibration, list(qhat ORDER BY y_true) AS qhats FROM variants GROUP BY ALL)
SELECT model_id, y_true AS label_code, calibration, label_name, n_calib, count(score) AS n_valid, qhat,
       1 - qhat AS prob_cutoff, avg((score <= qhat)::INT) AS coverage,
       avg(len(list_where(probs, [1 - p <= qhats[j] FOR p, j IN probs]))) AS avg_set_size
FROM variants JOIN lists USING (model_id, calibration) LEFT JOIN valid USING (model_id, y_true)
GROUP BY ALL"""

CALIBRATION_STABILITY_SQL = f"""
WITH {_BATCHES_CTE}
SELECT model_id, batch_no, qhat, count(*) AS n_valid, count(*) FILTER (score <= qhat) AS n_covered,
       n_covered / n_valid AS coverage, avg(len([p FOR p IN probs IF 1 - p <= qhat])) AS avg_set_size
FROM batch_thresholds JOIN valid USING (model_id) WHERE calib_size = 100 GROUP BY 1, 2, 3"""

COVERAGE_DENSITY_AUDIT_SQL = f"""
WITH batches AS ({CALIBRATION_STABILITY_SQL}),
ranges AS (
    SELECT model_id, n_valid AS m, count(*) AS total, unnest(range(20))::INT AS bin_no,
           40 * min(n_covered) - IF(min(n_covered) = max(n_covered), 20 * n_valid, 0) AS origin,
           IF(min(n_covered) = max(n_covered), n_valid, max(n_covered) - min(n_covered)) AS span
    FROM batches GROUP BY 1, 2
),
bins AS (
    SELECT *, origin + 2 * bin_no * span AS low, low + 2 * span AS high, round_even((low + span) / 40, 0) AS j,
           CASE WHEN j BETWEEN 0 AND m THEN
               m * exp(lgamma(m + 1) - lgamma(j + 1) - lgamma(m - j + 1) + lgamma(j + 91) + lgamma(m - j + 10)
                       - lgamma(m + 101) - lgamma(91) - lgamma(10) + lgamma(101))
           ELSE 0 END AS theory
    FROM ranges
)
SELECT model_id, bin_no, low / 40 / m AS bin_start, high / 40 / m AS bin_end,
       count(*) FILTER (40 * n_covered >= low AND (40 * n_covered < high OR bin_no = 19)) AS n_batches,
       n_batches / (total * span / m / 20) AS observed_density, IF(theory < 1e-100, 0, theory) AS theory_density
FROM bins JOIN batches USING (model_id) GROUP BY model_id, bin_no, low, high, m, total, span, theory"""

COVERAGE_BY_CALIBRATION_SIZE_SQL = f"""
WITH {_BATCHES_CTE},
judged AS (
    SELECT model_id, calib_size, batch_no, qhat, avg((score <= qhat)::INT) AS coverage
    FROM batch_thresholds JOIN valid USING (model_id) GROUP BY ALL
),
law AS (
    SELECT *, (9 * calib_size + 18) // 10 AS a, calib_size + 1 - a AS b,
           CASE WHEN coverage = 0 THEN 0 WHEN coverage = 1 THEN IF(b = 1, a, 0)
                ELSE exp((a - 1) * ln(coverage) + (b - 1) * ln(1 - coverage) + lgamma(a + b) - lgamma(a) - lgamma(b))
           END AS density
    FROM judged
)
SELECT model_id, calib_size, batch_no, qhat, coverage, IF(density < 1e-100, 0, density) AS beta_density FROM law"""

STREAM_PREDICTION_SETS_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT case_id, model_id, class_labels[list_position(probs, list_max(probs))] AS pred_label,
       list_where(class_labels, [1 - p <= qhat FOR p IN probs]) AS pred_set, len(pred_set) AS pred_set_size
FROM well_formed JOIN thresholds USING (model_id) WHERE alpha = 0.05 AND sample_set = 'live'"""

STREAM_LABEL_RECALIBRATION_SQL = f"""
WITH {_THRESHOLDS_CTE}
SELECT model_id, y_true AS label_code, n, k, qhat FROM label_thresholds WHERE n > 0"""
