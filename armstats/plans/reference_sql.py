"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the tables as views under their own names and is
written independently of the Spark code, as a test of it.  Queries whose
results need tail probabilities of the F, normal or studentized range
distributions have no statement here; their tests use known values instead.
"""

# Leading or trailing white space, and missing-value tokens, as in cleaning.
_WS = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_NUMBER = r"'(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$'"

OBSERVATIONS_CTE = f"""
_trimmed AS (
  SELECT *, regexp_replace(promotion, {_WS}, '', 'g') AS _a,
            regexp_replace(sales_in_thousands, {_WS}, '', 'g') AS _s
  FROM campaign_rows
),
_parsed AS (
  SELECT *,
    CASE WHEN _a IS NULL OR _a IN ({_TOKENS}) THEN 'missing_arm'
         WHEN NOT regexp_matches(_a, '^[+-]?[0-9]+$') OR TRY_CAST(_a AS BIGINT) IS NULL THEN 'bad_arm'
         WHEN _s IS NULL OR _s IN ({_TOKENS}) THEN 'missing_metric'
         WHEN NOT regexp_matches(_s, {_NUMBER}) THEN 'bad_metric' END AS _reason
  FROM _trimmed
),
obs AS (
  SELECT experiment_id, market_id, market_size, location_id, age_of_store,
         TRY_CAST(_a AS BIGINT) AS arm, week, TRY_CAST(_s AS DOUBLE) AS x, loaded_at, source_file, line_no
  FROM _parsed WHERE _reason IS NULL
)"""

CLEAN_ROWS = f"WITH {OBSERVATIONS_CTE} SELECT * FROM obs"

REJECTED_ROWS = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, market_id, market_size, location_id, age_of_store, promotion, week,
       sales_in_thousands, loaded_at, source_file, line_no, _reason AS reason
FROM _parsed WHERE _reason IS NOT NULL"""

_NN = "CASE WHEN isnan({0}) THEN NULL ELSE {0} END"

ARM_KPI = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n FROM obs GROUP BY ALL"""

WEEKLY_ARM_KPI = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, week, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n FROM obs GROUP BY ALL"""

MARKET_ARM_KPI = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, market_id, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n FROM obs GROUP BY ALL"""

SEGMENT_ARM_KPI = f"""WITH {OBSERVATIONS_CTE},
seg AS (
  SELECT *, CASE lower(regexp_replace(market_size, {_WS}, '', 'g'))
              WHEN 'small' THEN 'Small' WHEN 'medium' THEN 'Medium' WHEN 'large' THEN 'Large' END AS segment
  FROM obs
)
SELECT experiment_id, segment, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n
FROM seg WHERE segment IS NOT NULL GROUP BY ALL"""

DISTINCT_ARMS = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, arm, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY arm) AS INTEGER) AS arm_order
FROM (SELECT DISTINCT experiment_id, arm FROM obs)"""

DESCRIBE_METRIC = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, count(*) AS n, {_NN.format('avg(x)')} AS mean,
       CASE WHEN count(*) > 1 THEN {_NN.format('stddev_samp(x)')} END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM obs GROUP BY experiment_id"""

_FENCES = f"""WITH {OBSERVATIONS_CTE},
q AS (
  SELECT experiment_id, arm, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM obs GROUP BY experiment_id, arm
),
f AS (
  SELECT *, CASE WHEN isnan(q1 - 1.5 * (q3 - q1)) THEN NULL ELSE q1 - 1.5 * (q3 - q1) END AS lo, CASE WHEN isnan(q3 + 1.5 * (q3 - q1)) THEN NULL ELSE q3 + 1.5 * (q3 - q1) END AS hi FROM q
)"""

BOX_SUMMARY = f"""{_FENCES}
SELECT f.experiment_id, f.arm, f.n, f.q1, f.median, f.q3,
       least(min(o.x) FILTER (WHERE o.x >= f.lo), f.q1) AS whisker_low,
       greatest(max(o.x) FILTER (WHERE o.x <= f.hi), f.q3) AS whisker_high,
       count(*) FILTER (WHERE o.x < f.lo OR o.x > f.hi) AS n_outliers
FROM f JOIN obs o ON o.experiment_id = f.experiment_id AND o.arm = f.arm
GROUP BY f.experiment_id, f.arm, f.n, f.q1, f.median, f.q3, f.lo, f.hi"""

BOX_OUTLIERS = f"""{_FENCES}
SELECT o.experiment_id, o.arm, o.location_id, o.week, o.x, o.loaded_at, o.source_file, o.line_no
FROM obs o JOIN f ON o.experiment_id = f.experiment_id AND o.arm = f.arm
WHERE o.x < f.lo OR o.x > f.hi"""

_BOARD = f"""WITH {OBSERVATIONS_CTE},
kpi AS (SELECT experiment_id, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n FROM obs GROUP BY ALL),
board AS (
  SELECT experiment_id,
         CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY mean DESC NULLS LAST, arm) AS INTEGER) AS rank,
         arm, mean, n
  FROM kpi
)"""

LEADERBOARD = f"{_BOARD} SELECT * FROM board"

TOP_ARMS = f"{_BOARD} SELECT * FROM board WHERE rank <= 5"

_LIFT = "CASE WHEN {1} = 0 OR {1} IS NULL THEN NULL ELSE " + _NN.format("100.0 * ({0} - {1}) / {1}") + " END"

WINNER_LIFT = f"""{_BOARD}
SELECT experiment_id, max(arm) FILTER (WHERE rank = 1) AS winner, max(mean) FILTER (WHERE rank = 1) AS winner_mean,
       max(arm) FILTER (WHERE rank = 2) AS runner_up, max(mean) FILTER (WHERE rank = 2) AS runner_up_mean,
       {_LIFT.format('max(mean) FILTER (WHERE rank = 1)', 'max(mean) FILTER (WHERE rank = 2)')} AS lift_pct
FROM board GROUP BY experiment_id"""

WEEKLY_WINNER = f"""WITH {OBSERVATIONS_CTE},
kpi AS (SELECT experiment_id, week, arm, {_NN.format('avg(x)')} AS mean FROM obs WHERE week IS NOT NULL GROUP BY ALL),
board AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, week ORDER BY mean DESC NULLS LAST, arm) AS rank FROM kpi
)
SELECT experiment_id, week, max(arm) FILTER (WHERE rank = 1) AS winner, max(mean) FILTER (WHERE rank = 1) AS winner_mean,
       max(arm) FILTER (WHERE rank = 2) AS runner_up, max(mean) FILTER (WHERE rank = 2) AS runner_up_mean,
       {_LIFT.format('max(mean) FILTER (WHERE rank = 1)', 'max(mean) FILTER (WHERE rank = 2)')} AS lift_pct
FROM board GROUP BY experiment_id, week"""

LIFT_VS_CONTROL = f"""WITH {OBSERVATIONS_CTE},
kpi AS (SELECT experiment_id, arm, {_NN.format('avg(x)')} AS mean FROM obs GROUP BY ALL),
ctrl AS (SELECT experiment_id, min(promotion) AS control_arm FROM promotions WHERE is_control GROUP BY experiment_id)
SELECT k.experiment_id, c.control_arm, k.arm, b.mean AS control_mean, k.mean AS arm_mean,
       {_LIFT.format('k.mean', 'b.mean')} AS lift_pct
FROM kpi k JOIN ctrl c ON k.experiment_id = c.experiment_id
JOIN kpi b ON b.experiment_id = c.experiment_id AND b.arm = c.control_arm
WHERE k.arm <> c.control_arm"""

ARM_KPI_LABELED = f"""WITH {OBSERVATIONS_CTE},
kpi AS (SELECT experiment_id, arm, {_NN.format('avg(x)')} AS mean, count(*) AS n FROM obs GROUP BY ALL),
p AS (SELECT DISTINCT experiment_id, promotion, label, is_control FROM promotions)
SELECT p.experiment_id, p.promotion, p.label, p.is_control, k.mean, coalesce(k.n, 0) AS n
FROM p LEFT JOIN kpi k ON k.experiment_id = p.experiment_id AND k.arm = p.promotion"""

OLS_ONE_FACTOR = f"""WITH {OBSERVATIONS_CTE},
m AS (SELECT experiment_id, arm, count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS m2 FROM obs GROUP BY ALL),
g AS (
  SELECT experiment_id, sum(n) AS nn, count(*) AS k, sum(m2) AS ssw, sum(n * mean) / sum(n) AS grand,
         min(arm) AS base FROM m GROUP BY experiment_id
),
t AS (
  SELECT g.*, (SELECT sum(m.n * (m.mean - g.grand) ^ 2) FROM m WHERE m.experiment_id = g.experiment_id) AS ssb,
         CASE WHEN g.nn > g.k THEN g.ssw / (g.nn - g.k) END AS mse,
         (SELECT m.n FROM m WHERE m.experiment_id = g.experiment_id AND m.arm = g.base) AS n0,
         (SELECT m.mean FROM m WHERE m.experiment_id = g.experiment_id AND m.arm = g.base) AS mean0
  FROM g
)
SELECT m.experiment_id, m.arm, m.arm = t.base AS is_intercept,
       {_NN.format('CASE WHEN m.arm = t.base THEN t.mean0 ELSE m.mean - t.mean0 END')} AS coef,
       {_NN.format('CASE WHEN m.arm = t.base THEN sqrt(t.mse / t.n0) ELSE sqrt(t.mse * (1.0 / t.n0 + 1.0 / m.n)) END')} AS std_err,
       CASE WHEN t.ssb + t.ssw = 0 THEN NULL ELSE {_NN.format('t.ssb / (t.ssb + t.ssw)')} END AS r2
FROM m JOIN t ON m.experiment_id = t.experiment_id"""

# z(0.975) + z(0.80): a two-sided 5% test with 80% power.
_POWER_Z = "(1.959963984540054 + 0.8416212335729143)"

ARM_POWER = f"""WITH {OBSERVATIONS_CTE},
m AS (SELECT experiment_id, arm, count(*) AS n, {_NN.format('avg(x)')} AS mean, var_pop(x) * count(*) AS m2
      FROM obs GROUP BY ALL),
pooled AS (
  SELECT experiment_id, CASE WHEN sum(n) > count(*) THEN {_NN.format('sum(m2) / (sum(n) - count(*))')} END AS mse
  FROM m GROUP BY experiment_id
),
board AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY mean DESC NULLS LAST, arm) AS rank FROM m
),
top AS (
  SELECT experiment_id,
         max(arm) FILTER (WHERE rank = 1) AS winner, max(arm) FILTER (WHERE rank = 2) AS runner_up,
         max(n) FILTER (WHERE rank = 1) AS n_winner, max(n) FILTER (WHERE rank = 2) AS n_runner_up,
         max(mean) FILTER (WHERE rank = 1) AS mw, max(mean) FILTER (WHERE rank = 2) AS mr
  FROM board GROUP BY experiment_id
),
d AS (
  SELECT top.*, {_NN.format('mw - mr')} AS observed_diff,
         CASE WHEN mse < 'inf'::DOUBLE THEN {_NN.format(f'{_POWER_Z} * sqrt(mse * (1.0 / n_winner + 1.0 / n_runner_up))')} END
           AS detectable_diff
  FROM top JOIN pooled USING (experiment_id)
)
SELECT experiment_id, winner, runner_up, n_winner, n_runner_up, observed_diff,
       {_LIFT.format('mw', 'mr')} AS observed_lift_pct, detectable_diff,
       {_LIFT.format('mr + detectable_diff', 'mr')} AS detectable_lift_pct,
       CASE WHEN observed_diff > 0 THEN {_NN.format('(detectable_diff / observed_diff) ^ 2')} END AS size_factor,
       observed_diff >= detectable_diff AS powered
FROM d"""

CAMPAIGN_ROWS_LATEST = f"""WITH {OBSERVATIONS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY experiment_id, location_id, week
    ORDER BY loaded_at DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST, x DESC,
             experiment_id DESC, market_id DESC NULLS LAST, market_size DESC NULLS LAST,
             location_id DESC, age_of_store DESC NULLS LAST, arm DESC, week DESC) AS _r
  FROM obs WHERE location_id IS NOT NULL AND week IS NOT NULL
)
SELECT experiment_id, market_id, market_size, location_id, age_of_store, arm, week, x, loaded_at, source_file, line_no
FROM ranked WHERE _r = 1"""

STORE_ENRICHED_ROWS = f"""WITH {OBSERVATIONS_CTE}
SELECT o.*, m.market_name, m.market_size AS canonical_size, s.store_name, s.drive_thru
FROM obs o LEFT JOIN markets m ON m.market_id = o.market_id LEFT JOIN stores s ON s.location_id = o.location_id"""

DUPLICATE_DELIVERIES = """
SELECT source_file, sum(c) AS n_rows, count(*) AS n_distinct, sum(c) - count(*) AS n_extra_copies
FROM (SELECT *, count(*) AS c FROM campaign_rows GROUP BY ALL) GROUP BY source_file"""

LATE_ARRIVALS = """
SELECT r.experiment_id, r.location_id, r.week, r.loaded_at, r.source_file,
       (epoch_us(r.loaded_at) / 1e6 - (date_diff('day', DATE '1970-01-01', e.start_date) + 7 * r.week) * 86400) / 86400.0 AS days_late
FROM campaign_rows r JOIN experiments e ON e.experiment_id = r.experiment_id
WHERE r.week IS NOT NULL
  AND (epoch_us(r.loaded_at) / 1e6 - (date_diff('day', DATE '1970-01-01', e.start_date) + 7 * r.week) * 86400) / 86400.0 > 14"""

ASSIGNMENT_CONFLICTS = f"""WITH {OBSERVATIONS_CTE}
SELECT experiment_id, location_id, list_sort(list(DISTINCT arm)) AS arms, count(*) AS n_rows
FROM obs WHERE location_id IS NOT NULL GROUP BY experiment_id, location_id HAVING count(DISTINCT arm) >= 2"""

ORPHAN_REFERENCES = f"""WITH {OBSERVATIONS_CTE}
SELECT o.experiment_id, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM promotions p WHERE p.experiment_id = o.experiment_id AND p.promotion = o.arm)) AS n_unplanned_arm,
  count(*) FILTER (WHERE o.location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.location_id = o.location_id)) AS n_unknown_store,
  count(*) FILTER (WHERE o.market_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM markets m WHERE m.market_id = o.market_id)) AS n_unknown_market
FROM obs o GROUP BY o.experiment_id"""

MARKET_SIZE_MISMATCH = f"""
SELECT r.market_id, count(*) AS n_rows,
  count(*) FILTER (WHERE r.market_size IS NULL) AS n_null,
  count(*) FILTER (WHERE r.market_size = m.market_size) AS n_exact,
  count(*) FILTER (WHERE r.market_size <> m.market_size AND lower(regexp_replace(r.market_size, {_WS}, '', 'g'))
                                                         = lower(regexp_replace(m.market_size, {_WS}, '', 'g'))) AS n_format_only,
  count(*) FILTER (WHERE r.market_size <> m.market_size AND lower(regexp_replace(r.market_size, {_WS}, '', 'g'))
                                                         <> lower(regexp_replace(m.market_size, {_WS}, '', 'g'))) AS n_conflict
FROM campaign_rows r JOIN markets m ON m.market_id = r.market_id GROUP BY r.market_id"""

EXPERIMENT_COVERAGE = f"""WITH {OBSERVATIONS_CTE},
s AS (SELECT experiment_id, count(DISTINCT location_id) AS n_stores FROM obs GROUP BY experiment_id),
p AS (
  SELECT o.experiment_id, count(DISTINCT (o.location_id, o.week)) AS present
  FROM obs o JOIN experiments e ON e.experiment_id = o.experiment_id
  WHERE o.location_id IS NOT NULL AND o.week BETWEEN 1 AND e.n_weeks GROUP BY o.experiment_id
)
SELECT e.experiment_id, s.n_stores, s.n_stores * e.n_weeks AS expected, coalesce(p.present, 0) AS present,
       s.n_stores * e.n_weeks - coalesce(p.present, 0) AS missing
FROM experiments e JOIN s ON s.experiment_id = e.experiment_id LEFT JOIN p ON p.experiment_id = e.experiment_id"""

EXPERIMENT_CATALOG_SUMMARY = f"""WITH {OBSERVATIONS_CTE},
a AS (
  SELECT o.experiment_id, count(*) AS n_rows, count(DISTINCT o.arm) AS arms_observed,
         count(DISTINCT o.week) AS weeks_observed, count(DISTINCT o.location_id) AS n_stores,
         count(*) FILTER (WHERE o.arm < 1 OR o.arm > e.n_arms) AS unplanned_arm_rows
  FROM obs o JOIN experiments e ON e.experiment_id = o.experiment_id GROUP BY o.experiment_id
)
SELECT e.experiment_id, lower(regexp_replace(e.status, {_WS}, '', 'g')) AS status, e.n_weeks, e.n_arms,
       coalesce(a.n_rows, 0) AS n_rows, coalesce(a.arms_observed, 0) AS arms_observed,
       coalesce(a.weeks_observed, 0) AS weeks_observed, coalesce(a.n_stores, 0) AS n_stores,
       coalesce(a.unplanned_arm_rows, 0) AS unplanned_arm_rows
FROM experiments e LEFT JOIN a ON a.experiment_id = e.experiment_id"""

REQUEST_VALIDATION = f"""
WITH picked AS (
  SELECT r.request_id, r.experiment_id, unnest(list_distinct(r.arms)) AS arm FROM analysis_requests r
),
unknown AS (
  SELECT p.request_id, list_sort(list(DISTINCT p.arm)) AS arms FROM picked p
  WHERE NOT EXISTS (SELECT 1 FROM promotions q WHERE q.experiment_id = p.experiment_id AND q.promotion = p.arm)
  GROUP BY p.request_id
)
SELECT r.request_id,
       EXISTS (SELECT 1 FROM experiments e WHERE e.experiment_id = r.experiment_id) AS experiment_known,
       r.arms IS NULL AS selects_all,
       coalesce(len(r.arms) = 0, false) AS empty_selection,
       CASE WHEN r.arms IS NOT NULL THEN len(list_distinct(r.arms)) END AS n_selected,
       coalesce(u.arms, []::BIGINT[]) AS unknown_arms,
       r.segment IS NULL OR lower(regexp_replace(r.segment, {_WS}, '', 'g')) IN ('small', 'medium', 'large') AS segment_valid
FROM analysis_requests r LEFT JOIN unknown u ON u.request_id = r.request_id"""

REQUEST_ARM_KPI = f"""WITH {OBSERVATIONS_CTE}
SELECT r.request_id, o.arm, {_NN.format('avg(o.x)')} AS mean, count(*) AS n
FROM analysis_requests r JOIN obs o ON o.experiment_id = r.experiment_id
WHERE (r.arms IS NULL OR list_contains(r.arms, o.arm))
  AND (r.segment IS NULL OR lower(regexp_replace(o.market_size, {_WS}, '', 'g')) = lower(regexp_replace(r.segment, {_WS}, '', 'g')))
GROUP BY r.request_id, o.arm"""

CAMPAIGN_CSV_LOAD = "SELECT * FROM campaign_rows"

REFERENCE_SQL = {
    "filter_arms": CLEAN_ROWS,
    "campaign_csv_load": CAMPAIGN_CSV_LOAD,
    "arm_kpi": ARM_KPI,
    "weekly_arm_kpi": WEEKLY_ARM_KPI,
    "market_arm_kpi": MARKET_ARM_KPI,
    "segment_arm_kpi": SEGMENT_ARM_KPI,
    "distinct_arms": DISTINCT_ARMS,
    "describe_metric": DESCRIBE_METRIC,
    "box_summary": BOX_SUMMARY,
    "box_outliers": BOX_OUTLIERS,
    "leaderboard": LEADERBOARD,
    "top_arms": TOP_ARMS,
    "winner_lift": WINNER_LIFT,
    "weekly_winner": WEEKLY_WINNER,
    "lift_vs_control": LIFT_VS_CONTROL,
    "arm_kpi_labeled": ARM_KPI_LABELED,
    "ols_one_factor": OLS_ONE_FACTOR,
    "arm_power": ARM_POWER,
    "store_enriched_rows": STORE_ENRICHED_ROWS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "late_arrivals": LATE_ARRIVALS,
    "assignment_conflicts": ASSIGNMENT_CONFLICTS,
    "orphan_references": ORPHAN_REFERENCES,
    "market_size_mismatch": MARKET_SIZE_MISMATCH,
    "experiment_coverage": EXPERIMENT_COVERAGE,
    "experiment_catalog_summary": EXPERIMENT_CATALOG_SUMMARY,
}
