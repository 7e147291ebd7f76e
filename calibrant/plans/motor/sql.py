"""What the motor jobs compute, in plain DuckDB SQL over the same tables. The tests compare the two."""

from calibrant.plans.motor.ingest import CLAIM_CSV, POLICY_CSV
from calibrant.sources.csv import CsvLayout


def _scan(table: str, layout: CsvLayout) -> str:
    """Split each line into its fields, and then check and convert these one by one."""
    checks = {
        "bigint": "regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL",
        "double": "({0} = '' OR regexp_full_match({0}, '[-+.0-9eE]+') AND isfinite(try_cast({0} AS DOUBLE)))",
        "string": "true",
    }
    fields = [
        (f"f[{i}]", name, kind) for i, (_, name, kind) in enumerate(layout.columns, 1)
    ]
    typed = [
        f"IF(ok, try_cast(nullif({text}, '') AS {kind}), NULL) AS {name}"
        for text, name, kind in fields
    ]
    return f"""
    SELECT {", ".join(typed)}, IF(ok, 'ok', 'rejected') AS line_status, IF(ok, NULL, raw_line) AS raw_line, line_no
    FROM (
        SELECT *,
               [IF(t LIKE '"%"', replace(t[2:-2], '""', '"'), t)
                FOR t IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f,
               len(f) = {len(fields)} AND {" AND ".join(checks[kind].format(text) for text, _, kind in fields)} AS ok
        FROM {table} WHERE raw_line NOT IN ('', '{layout.header}')
    )"""


_LINES_CTE = f"""
policy_scan AS ({_scan("policy_lines", POLICY_CSV)}),
claim_scan AS ({_scan("claim_lines", CLAIM_CSV)}),
good_policies AS (SELECT * EXCLUDE (line_status, raw_line, line_no) FROM policy_scan WHERE line_status = 'ok'),
kept AS (FROM good_policies QUALIFY count(*) OVER (PARTITION BY policy_id) = 1)"""

_TOTALS_CTE = """
totals AS (
    SELECT policy_id, list(claim_amount ORDER BY claim_id) AS claims, count(*) AS n_claims,
           coalesce(sum(claim_amount) FILTER (isfinite(claim_amount)), 0) AS total_amount
    FROM motor_claims GROUP BY policy_id
)"""

_ENCODING_CTE = """
learned AS (
    SELECT list_sort(list(DISTINCT COLUMNS('veh_brand|veh_gas|region_code|veh_power|area'))) AS 'levels_\\0'
    FROM fitting
),
finite AS (SELECT veh_age, driv_age, bonus_malus, IF(isfinite(density), density, NULL) AS density FROM fitting),
moments AS (
    SELECT avg(COLUMNS(*)) AS 'mean_\\0', coalesce(nullif(stddev_pop(COLUMNS(*)), 0), 1) AS 'sd_\\0' FROM finite
),
encoded AS (
    SELECT policy_id, area,
           [(v IS NOT DISTINCT FROM veh_brand)::INT FOR v IN levels_veh_brand]
           || [(v IS NOT DISTINCT FROM veh_gas)::INT FOR v IN levels_veh_gas]
           || [(v IS NOT DISTINCT FROM region_code)::INT FOR v IN levels_region_code] AS indicators,
           (veh_age - mean_veh_age) / sd_veh_age AS veh_age_z,
           (driv_age - mean_driv_age) / sd_driv_age AS driv_age_z,
           (bonus_malus - mean_bonus_malus) / sd_bonus_malus AS bonus_malus_z,
           IF(isfinite(density), (density - mean_density) / sd_density, NULL) AS density_z,
           list_position(levels_veh_power, veh_power) - 1 AS veh_power_code,
           IF(area IS NULL, NULL, list_position(levels_area, area) - 1) AS area_code
    FROM motor_policies, learned, moments
)"""

POLICY_CSV_SCAN_SQL = f"WITH {_LINES_CTE} SELECT * EXCLUDE line_no FROM policy_scan"

CLAIM_CSV_SCAN_SQL = f"WITH {_LINES_CTE} SELECT * EXCLUDE line_no FROM claim_scan"

DUPLICATE_POLICY_KEYS_SQL = f"""
WITH {_LINES_CTE}
SELECT policy_id, count(*) AS n_lines, count(DISTINCT good_policies) AS n_versions
FROM good_policies GROUP BY policy_id HAVING count(*) > 1"""

MOTOR_CSV_LOAD_SQL = f"""
WITH {_LINES_CTE},
lists AS (SELECT policy_id, list(claim_amount ORDER BY line_no) AS claims FROM claim_scan GROUP BY policy_id)
SELECT * REPLACE (coalesce(len(claims), 0) AS claim_nb), coalesce(list_sum(claims), 0) AS total_loss,
       CASE WHEN exposure > 0 THEN coalesce(len(claims), 0) / exposure END AS frequency
FROM kept LEFT JOIN lists USING (policy_id)"""

MOTOR_SET_ASIDE_LINES_SQL = f"""
WITH {_LINES_CTE}
SELECT 'policies.csv' AS source, line_no, IF(line_status = 'ok', 'repeated_id', 'malformed') AS reason,
       policy_id, policy_lines.raw_line
FROM policy_scan JOIN policy_lines USING (line_no) ANTI JOIN kept USING (policy_id)
UNION ALL
SELECT 'claims.csv', line_no, IF(line_status = 'ok', 'unknown_policy', 'malformed'), policy_id, claim_lines.raw_line
FROM claim_scan JOIN claim_lines USING (line_no) ANTI JOIN kept USING (policy_id)"""

POLICY_CLAIM_HISTORY_SQL = f"""
WITH {_TOTALS_CTE}
SELECT policy_id, exposure, claims, coalesce(n_claims, 0) AS claim_nb, coalesce(total_amount, 0) AS total_loss,
       CASE WHEN isfinite(exposure) AND exposure > 0 THEN coalesce(n_claims, 0) / exposure END AS frequency
FROM motor_policies LEFT JOIN totals USING (policy_id)"""

POLICY_CLAIM_MATCH_SUMMARY_SQL = f"""
WITH {_TOTALS_CTE},
merged AS (
    SELECT *, CASE WHEN claim_nb IS NULL THEN 'right_only' WHEN n_claims IS NULL THEN 'left_only' ELSE 'both' END
              AS match_status
    FROM motor_policies FULL JOIN totals USING (policy_id)
)
SELECT match_status, count(policy_id) AS n_ids, coalesce(sum(n_claims), 0)::BIGINT AS n_claims,
       coalesce(sum(total_amount), 0) AS total_amount
FROM (SELECT unnest(['both', 'left_only', 'right_only']) AS match_status) LEFT JOIN merged USING (match_status)
GROUP BY match_status"""

ORPHAN_CLAIMS_SQL = f"""
WITH {_TOTALS_CTE}
SELECT policy_id, n_claims, total_amount FROM totals ANTI JOIN motor_policies USING (policy_id)"""

CLAIM_COUNT_MISMATCHES_SQL = f"""
WITH {_TOTALS_CTE}
SELECT policy_id, claim_nb AS declared_nb, coalesce(n_claims, 0) AS actual_nb
FROM motor_policies LEFT JOIN totals USING (policy_id) WHERE declared_nb != actual_nb"""

CLAIM_LEVEL_ROWS_SQL = """
SELECT policy_id, (row_number() OVER (PARTITION BY policy_id ORDER BY claim_id) - 1)::INT AS claim_pos, claim_amount,
       count(*) OVER (PARTITION BY policy_id) AS claim_nb, motor_policies.* EXCLUDE (policy_id, claim_nb)
FROM motor_claims JOIN motor_policies USING (policy_id)
QUALIFY NOT isnan(claim_amount)"""

CLAIM_COUNT_DISTRIBUTION_SQL = f"""
SELECT claim_nb, count(*) AS n_policies, log10(count(*)) AS log10_policies
FROM ({POLICY_CLAIM_HISTORY_SQL}) GROUP BY claim_nb"""

CLAIM_AMOUNT_LOG_HISTOGRAM_SQL = """
WITH logs AS (
    SELECT log10(claim_amount + 0.00001) AS v FROM motor_claims SEMI JOIN motor_policies USING (policy_id)
    WHERE isfinite(claim_amount) AND claim_amount >= 0
),
extent AS (
    SELECT IF(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo, max(v) + margin AS hi,
           unnest(range(30))::INT AS bin_no
    FROM logs HAVING count(*) > 0
),
bins AS (
    SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end FROM extent
)
SELECT bin_no, bin_start, bin_end, count(v) AS n_claims, log10(nullif(count(v), 0)) AS log10_claims
FROM bins LEFT JOIN logs ON v >= bin_start AND (v < bin_end OR bin_no = 29) GROUP BY ALL"""

STREAM_POLICY_LOSS_UPSERT_SQL = f"SELECT policy_id, claim_nb, total_loss, frequency FROM ({POLICY_CLAIM_HISTORY_SQL})"

POLICY_ONE_HOT_SQL = f"WITH fitting AS (FROM motor_policies), {_ENCODING_CTE} SELECT policy_id, indicators FROM encoded"

POLICY_STANDARDIZED_SQL = f"""
WITH fitting AS (FROM motor_policies), {_ENCODING_CTE}
SELECT policy_id, veh_age_z, driv_age_z, bonus_malus_z, density_z FROM encoded"""

POLICY_ORDINAL_CODES_SQL = f"""
WITH fitting AS (FROM motor_policies), {_ENCODING_CTE}
SELECT policy_id, veh_power_code, area_code FROM encoded"""

POLICY_FEATURE_VECTORS_SQL = f"""
WITH fitting AS (FROM motor_policies SEMI JOIN motor_claims USING (policy_id)), {_ENCODING_CTE}
SELECT policy_id,
       indicators::DOUBLE[] || [veh_age_z, driv_age_z, bonus_malus_z, density_z, veh_power_code, area_code] AS features,
       list_sum(indicators) < 3 OR veh_power_code IS NULL OR (area IS NOT NULL AND area_code IS NULL) AS has_unseen
FROM encoded WHERE EXISTS (FROM fitting)"""
