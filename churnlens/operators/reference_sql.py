"""Reference SQL (DuckDB dialect) stating what each report returns.

Tests run these over the same Parquet tables, registered as views named
``subscriber_extract``, ``extract_manifest`` and ``subscriber_events``, and compare
them with the Spark jobs.  Money is summed in integer cents and every rounded
quotient uses integer arithmetic, halves away from zero, so the SQL does not
depend on DuckDB's decimal division.  Finished decimals are returned as DOUBLE
and counts as BIGINT.
"""

from __future__ import annotations

from churnlens.sources.schemas import CUSTOMER_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS, STRING_LIMITS


def rounded(num: str, den: str, places: int) -> str:
    """``num / den`` rounded to ``places`` (integer operands), as DOUBLE; NULL if den is 0 or NULL."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({num}) * ((2 * abs({num}) * {scale} + ({den})) // (2 * ({den}))) AS DOUBLE) / {scale} END)"
    )


def cents(column: str) -> str:
    return f"CAST(({column}) * 100 AS HUGEINT)"


def money(sum_of_cents: str) -> str:
    return f"(CAST({sum_of_cents} AS DOUBLE) / 100)"


def mean6(column: str) -> str:
    return rounded(f"sum({cents(column)})", f"(count({column}) * 100)", 6)


def rate(churned: str = "count_if(customer_status = 'Churned')", rows: str = "count(*)") -> str:
    return rounded(f"CAST(100 * {churned} AS HUGEINT)", rows, 2)


def _row_ok() -> str:
    checks = ["customer_id IS NOT NULL"]
    for name in CUSTOMER_COLUMNS:
        if name in STRING_LIMITS:
            checks.append(f"coalesce(length({name}) <= {STRING_LIMITS[name]}, true)")
        elif name in INTEGER_COLUMNS:
            checks.append(f"coalesce({name} BETWEEN -2147483648 AND 2147483647, true)")
        elif name in MONEY_COLUMNS:
            checks.append(f"coalesce(abs({name}) < 100000000, true)")
    return " AND ".join(checks)


ROW_OK = _row_ok()
COLS = ", ".join(CUSTOMER_COLUMNS)


def _typed(prefix: str = "") -> str:
    parts = []
    for name in CUSTOMER_COLUMNS:
        if name in INTEGER_COLUMNS:
            parts.append(f"CAST({prefix}{name} AS INTEGER) AS {name}")
        elif name in MONEY_COLUMNS:
            parts.append(f"CAST({prefix}{name} AS DECIMAL(10,2)) AS {name}")
        else:
            parts.append(f"{prefix}{name} AS {name}")
    return ", ".join(parts)


# The customer table: accepted rows, latest loaded_at per id, ids with differing latest rows dropped.
CUSTOMER_CTES = f"""
accepted AS (SELECT * FROM subscriber_extract WHERE {ROW_OK}),
latest AS (SELECT customer_id, max(loaded_at) AS t FROM accepted GROUP BY customer_id),
top_rows AS (
  SELECT a.*, min(a.extract_file) OVER (PARTITION BY a.customer_id) AS win_file
  FROM accepted a JOIN latest l ON a.customer_id = l.customer_id AND a.loaded_at = l.t),
winners AS (
  SELECT DISTINCT {", ".join("t." + c for c in CUSTOMER_COLUMNS)}, t.loaded_at
  FROM top_rows t),
customer_src AS (
  SELECT * FROM winners
  WHERE customer_id IN (SELECT customer_id FROM winners GROUP BY customer_id HAVING count(*) = 1)),
customer AS (SELECT {_typed()} FROM customer_src)
"""

_MARGIN_H = (
    "sign(100 * (" + cents("total_revenue") + " - " + cents("total_refunds") + " - "
    + cents("total_extra_data_charges") + " - " + cents("total_long_distance_charges") + ")) * "
    "((2 * abs(100 * (" + cents("total_revenue") + " - " + cents("total_refunds") + " - "
    + cents("total_extra_data_charges") + " - " + cents("total_long_distance_charges") + ")) * 100 + "
    + cents("total_revenue") + ") // (2 * " + cents("total_revenue") + "))"
)

ENRICHED_CTES = (
    CUSTOMER_CTES
    + f""",
enriched_h AS (
  SELECT {", ".join(
      "coalesce(value_deal, 'None') AS value_deal" if c == "value_deal"
      else "coalesce(internet_type, 'None') AS internet_type" if c == "internet_type"
      else c for c in CUSTOMER_COLUMNS)},
    CASE WHEN total_revenue > 0 THEN {_MARGIN_H} ELSE 0 END AS margin_h,
    CASE WHEN total_revenue >= 5000 THEN 'High Value' WHEN total_revenue >= 2000 THEN 'Medium Value'
         ELSE 'Low Value' END AS revenue_category,
    CASE WHEN tenure_in_months >= 36 THEN 'Long-term' WHEN tenure_in_months >= 12 THEN 'Medium-term'
         ELSE 'Short-term' END AS tenure_category,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_group
  FROM customer),
enriched AS (SELECT *, CAST(margin_h AS DOUBLE) / 100 AS profit_margin FROM enriched_h)
"""
)

RISK_SCORE = """(CASE WHEN tenure_in_months < 12 THEN 30 ELSE 0 END
  + CASE WHEN contract = 'Month-to-Month' THEN 25 ELSE 0 END
  + CASE WHEN paperless_billing = 'Yes' THEN 10 ELSE 0 END
  + CASE WHEN payment_method = 'Bank Withdrawal' THEN 15 ELSE 0 END
  + CASE WHEN number_of_referrals = 0 THEN 20 ELSE 0 END)"""

SERVICES = " + ".join(
    f"CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END"
    for c in [
        "phone_service",
        "internet_service",
        "online_security",
        "online_backup",
        "device_protection_plan",
        "premium_support",
        "streaming_tv",
        "streaming_movies",
        "streaming_music",
    ]
)


def over_enriched(select: str) -> str:
    return f"WITH {ENRICHED_CTES}\n{select}"


def over_customer(select: str) -> str:
    return f"WITH {CUSTOMER_CTES}\n{select}"


RECORD_COUNT = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM subscriber_extract"

NULL_PROFILE = "SELECT CAST(count(*) AS BIGINT) AS total_rows, " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_{c}"
    for c in ["customer_id", "gender", "age", "value_deal", "internet_type", "monthly_charge", "total_revenue"]
) + " FROM subscriber_extract"

DUPLICATE_KEYS = """SELECT customer_id, CAST(count(*) AS BIGINT) AS duplicate_count
FROM subscriber_extract GROUP BY customer_id HAVING count(*) > 1"""


def _violations() -> str:
    parts = [
        "SELECT 'customer_id' AS column_name, 'null_key' AS rule, CAST(count_if(customer_id IS NULL) AS BIGINT) "
        "AS violation_count FROM subscriber_extract",
        "SELECT 'customer_id', 'unique', CAST(count(customer_id) - count(DISTINCT customer_id) AS BIGINT) "
        "FROM subscriber_extract",
    ]
    for name in CUSTOMER_COLUMNS:
        if name in STRING_LIMITS:
            cond, rule = f"length({name}) > {STRING_LIMITS[name]}", "too_long"
        elif name in INTEGER_COLUMNS:
            cond, rule = f"NOT ({name} BETWEEN -2147483648 AND 2147483647)", "int_range"
        else:
            cond, rule = f"abs({name}) >= 100000000", "money_range"
        parts.append(f"SELECT '{name}', '{rule}', CAST(count_if({cond}) AS BIGINT) FROM subscriber_extract")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS = _violations()

LOAD_SUBSCRIBER_TABLE = over_customer("SELECT * FROM customer")

ENRICH_SUBSCRIBER_TABLE = over_enriched(
    f"SELECT {COLS}, profit_margin, revenue_category, tenure_category, age_group FROM enriched"
)
FILL_MISSING_VALUES = over_enriched("SELECT customer_id, value_deal, internet_type FROM enriched")
PROFIT_MARGIN = over_enriched("SELECT customer_id, profit_margin FROM enriched")
REVENUE_CATEGORY = over_enriched("SELECT customer_id, revenue_category FROM enriched")
TENURE_CATEGORY = over_enriched("SELECT customer_id, tenure_category FROM enriched")
AGE_GROUP = over_enriched("SELECT customer_id, age_group FROM enriched")
BAND_DISTRIBUTION = over_enriched(
    """SELECT revenue_category, tenure_category, age_group, CAST(count(*) AS BIGINT) AS customer_count
FROM enriched GROUP BY ALL ORDER BY 1, 2, 3"""
)

BUSINESS_METRICS = over_enriched(
    f"""SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue,
  {mean6('total_revenue')} AS avg_revenue_per_customer,
  {money(f"sum({cents('total_charges')})")} AS total_charges,
  {money(f"sum({cents('total_refunds')})")} AS total_refunds,
  {rounded('sum(margin_h) * 10000', 'count(margin_h)', 0)} / 1000000 AS avg_profit_margin,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_customers,
  CAST(count_if(customer_status = 'Stayed') AS BIGINT) AS retained_customers,
  {rate()} AS churn_rate
FROM enriched"""
)

REVENUE_BY_CATEGORY = over_enriched(
    f"""SELECT revenue_category, customer_count, {money('rev_c')} AS total_revenue, avg_revenue,
  {rounded('100 * rev_c', 'sum(rev_c) OVER ()', 2)} AS revenue_percentage
FROM (SELECT revenue_category, CAST(count(*) AS BIGINT) AS customer_count,
        sum({cents('total_revenue')}) AS rev_c, {mean6('total_revenue')} AS avg_revenue
      FROM enriched GROUP BY revenue_category)
ORDER BY rev_c DESC NULLS FIRST"""
)

CHURN_BY_STATE = over_enriched(
    f"""SELECT state, CAST(count(*) AS BIGINT) AS total_customers,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_customers, {rate()} AS churn_rate,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue, {mean6('monthly_charge')} AS avg_monthly_charge
FROM enriched GROUP BY state ORDER BY churn_rate DESC NULLS FIRST"""
)

TENURE_REVENUE_TREND = over_enriched(
    f"""SELECT tenure_category, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue, {mean6('monthly_charge')} AS avg_monthly_charge,
  {rounded('sum(margin_h) * 10000', 'count(margin_h)', 0)} / 1000000 AS avg_profit_margin,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count
FROM enriched GROUP BY tenure_category
ORDER BY CASE tenure_category WHEN 'Short-term' THEN 0 WHEN 'Medium-term' THEN 1 ELSE 2 END"""
)

CHURN_REASONS = over_enriched(
    f"""SELECT churn_category, churn_reason, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS lost_revenue,
  {rounded('sum(CAST(tenure_in_months AS HUGEINT))', 'count(tenure_in_months)', 1)} AS avg_tenure_months,
  {mean6('monthly_charge')} AS avg_monthly_charge
FROM enriched WHERE customer_status = 'Churned' GROUP BY churn_category, churn_reason
ORDER BY customer_count DESC"""
)

CUSTOMER_SEGMENTATION = over_enriched(
    f"""SELECT age_group, gender, revenue_category, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue,
  {rounded('sum(margin_h)', 'count(margin_h) * 100', 2)} AS avg_profit_margin,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS segment_churn_rate
FROM enriched GROUP BY age_group, gender, revenue_category
ORDER BY sum({cents('total_revenue')}) DESC NULLS FIRST"""
)

CONTRACT_PERFORMANCE = over_enriched(
    f"""SELECT contract, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue, {mean6('monthly_charge')} AS avg_monthly_charge,
  {rounded('sum(CAST(tenure_in_months AS HUGEINT))', 'count(tenure_in_months)', 6)} AS avg_tenure_months,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate
FROM enriched GROUP BY contract ORDER BY churn_rate ASC NULLS LAST"""
)

COHORT_ANALYSIS = over_enriched(
    f"""SELECT cohort, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue,
  {rounded(f"sum({cents('total_revenue')})", 'count(total_revenue) * 100', 2)} AS avg_revenue,
  CAST(min(total_revenue) AS DOUBLE) AS min_revenue, CAST(max(total_revenue) AS DOUBLE) AS max_revenue,
  round(stddev_samp(CAST(total_revenue AS DOUBLE)), 2) AS stddev_revenue,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate
FROM (SELECT *, CASE WHEN tenure_in_months <= 6 THEN '0-6 months' WHEN tenure_in_months <= 12 THEN '7-12 months'
        WHEN tenure_in_months <= 24 THEN '13-24 months' ELSE '25+ months' END AS cohort FROM enriched)
GROUP BY cohort
ORDER BY CASE cohort WHEN '0-6 months' THEN 0 WHEN '7-12 months' THEN 1 WHEN '13-24 months' THEN 2 ELSE 3 END"""
)

SERVICE_ADOPTION = over_enriched(
    f"""SELECT customer_id, CAST({SERVICES} AS INTEGER) AS total_services, total_revenue, customer_status,
  tenure_in_months FROM enriched"""
)

SERVICE_ADOPTION_SUMMARY = over_enriched(
    f"""SELECT total_services, CAST(count(*) AS BIGINT) AS customer_count, {mean6('total_revenue')} AS avg_revenue,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate
FROM (SELECT *, CAST({SERVICES} AS INTEGER) AS total_services FROM enriched)
GROUP BY total_services ORDER BY total_services"""
)

KPI_SUMMARY = over_enriched(
    f"""SELECT metric, value FROM (
  SELECT 1 AS k, 'Total Customers' AS metric, CAST(count(*) AS VARCHAR) AS value FROM enriched
  UNION ALL SELECT 2, 'Total Revenue', concat('$', printf('%.2f', {money(f"sum({cents('total_revenue')})")}))
    FROM enriched
  UNION ALL SELECT 3, 'Churn Rate', concat(printf('%.2f', {rate()}), '%') FROM enriched
  UNION ALL SELECT 4, 'Avg Revenue per Customer',
    concat('$', printf('%.2f', {rounded(f"sum({cents('total_revenue')})", 'count(total_revenue) * 100', 2)}))
    FROM enriched)
ORDER BY k"""
)

RISK_SCORE_DISTRIBUTION = over_enriched(
    f"""SELECT churn_risk_score, CAST(count(*) AS BIGINT) AS customer_count,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue
FROM (SELECT *, CAST({RISK_SCORE} AS INTEGER) AS churn_risk_score FROM enriched)
GROUP BY churn_risk_score ORDER BY churn_risk_score"""
)

HIGH_RISK_SEGMENTS = over_enriched(
    f"""SELECT contract, tenure_category, CAST(count(*) AS BIGINT) AS customer_count,
  {rounded('sum(CAST(churn_risk_score AS HUGEINT))', 'count(churn_risk_score)', 2)} AS avg_risk_score,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue
FROM (SELECT *, CAST({RISK_SCORE} AS INTEGER) AS churn_risk_score FROM enriched)
GROUP BY contract, tenure_category ORDER BY avg_risk_score DESC"""
)

# Active customers with a risk score of at least 70, and the money they carry, per state.
REVENUE_AT_RISK_BY_STATE = over_enriched(
    f"""SELECT state, CAST(count(*) AS BIGINT) AS active_customers,
  CAST(count_if(high_risk) AS BIGINT) AS high_risk_customers,
  {money(f"sum(CASE WHEN high_risk THEN {cents('monthly_charge')} END)")} AS monthly_charge_at_risk,
  {money(f"sum(CASE WHEN high_risk THEN {cents('total_revenue')} END)")} AS revenue_at_risk,
  {rounded(f"100 * sum(CASE WHEN high_risk THEN {cents('monthly_charge')} END)", f"sum({cents('monthly_charge')})", 2)}
    AS charge_at_risk_pct
FROM (SELECT *, ({RISK_SCORE}) >= 70 AS high_risk FROM enriched WHERE customer_status IN ('Stayed', 'Joined'))
GROUP BY state"""
)

REV_DESC = "total_revenue DESC NULLS FIRST, customer_id ASC"

TOP_REVENUE_DRIVERS = over_enriched(
    f"""SELECT customer_id, total_revenue, customer_status, state, contract, monthly_charge, tenure_in_months
FROM (SELECT *, ntile(5) OVER (ORDER BY {REV_DESC}) AS q, row_number() OVER (ORDER BY {REV_DESC}) AS p
      FROM enriched)
WHERE q = 1 ORDER BY p"""
)

TENURE_ORDER = "tenure_in_months ASC NULLS LAST, customer_id ASC"

REVENUE_TRENDS = over_enriched(
    f"""SELECT customer_id, tenure_in_months, monthly_charge, total_revenue, customer_status,
  CAST(sum(monthly_charge) OVER (ORDER BY {TENURE_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DOUBLE) AS running_total,
  {rounded(f"sum({cents('monthly_charge')}) OVER w3", "(count(monthly_charge) OVER w3) * 100", 6)}
    AS moving_avg_3m,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS revenue_rank,
  CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS revenue_dense_rank,
  CAST(ntile(10) OVER (ORDER BY {REV_DESC}) AS INTEGER) AS revenue_decile,
  percent_rank() OVER (ORDER BY total_revenue ASC NULLS LAST) AS revenue_percentile
FROM enriched
WINDOW w3 AS (ORDER BY {TENURE_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""
)

CHURN_RISK_SCORE = over_enriched(
    f"""SELECT customer_id, tenure_in_months, monthly_charge, total_revenue, customer_status, contract,
  number_of_referrals, CAST({RISK_SCORE} AS INTEGER) AS churn_risk_score,
  percent_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) * 100 AS revenue_percentile,
  CAST(ntile(4) OVER (ORDER BY {TENURE_ORDER}) AS INTEGER) AS tenure_quartile,
  CAST(row_number() OVER (ORDER BY {REV_DESC}) AS BIGINT) AS customer_value_rank
FROM enriched"""
)


def _value_segmentation(flipped: bool) -> str:
    def score(order: str) -> str:
        tile = f"ntile(5) OVER (ORDER BY {order})"
        return f"CAST({'6 - ' if flipped else ''}{tile} AS INTEGER)"

    return over_enriched(
        f"""SELECT customer_id, total_revenue, tenure_in_months, monthly_charge, customer_status, state,
  revenue_score, tenure_score, engagement_score,
  overall AS overall_value_score,
  CASE WHEN overall >= 4 THEN 'Champions' WHEN overall >= 3 THEN 'Loyal Customers'
       WHEN overall >= 2 THEN 'Potential Loyalists' ELSE 'At Risk' END AS value_segment
FROM (SELECT *, {rounded('CAST(revenue_score + tenure_score + engagement_score AS HUGEINT)', '3', 2)} AS overall
FROM (SELECT *, {score(REV_DESC)} AS revenue_score,
        {score('tenure_in_months DESC NULLS FIRST, customer_id ASC')} AS tenure_score,
        {score('monthly_charge DESC NULLS FIRST, customer_id ASC')} AS engagement_score FROM enriched))
ORDER BY overall_value_score DESC"""
    )


CUSTOMER_VALUE_SEGMENTATION = _value_segmentation(False)
CUSTOMER_VALUE_SEGMENTATION_FLIPPED = _value_segmentation(True)

VALUE_SEGMENT_SUMMARY = (
    "WITH seg AS (" + CUSTOMER_VALUE_SEGMENTATION + f""")
SELECT value_segment, CAST(count(*) AS BIGINT) AS customer_count,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue,
  CAST(count_if(customer_status = 'Churned') AS BIGINT) AS churned_count, {rate()} AS churn_rate
FROM seg GROUP BY value_segment"""
)

TOP_REVENUE_SHARE = over_enriched(
    f"""SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(count_if(q = 1) AS BIGINT) AS top_customers,
  {money(f"sum(CASE WHEN q = 1 THEN {cents('total_revenue')} END)")} AS top_revenue,
  {money(f"sum({cents('total_revenue')})")} AS total_revenue,
  {rounded(f"100 * sum(CASE WHEN q = 1 THEN {cents('total_revenue')} END)", f"sum({cents('total_revenue')})", 2)}
    AS top_revenue_share
FROM (SELECT *, ntile(5) OVER (ORDER BY {REV_DESC}) AS q FROM enriched)"""
)

TOP_DRIVERS_BY_STATUS = over_enriched(
    f"""SELECT customer_status, customer_count, {money('rev_c')} AS total_revenue,
  {rounded('100 * rev_c', 'sum(rev_c) OVER ()', 2)} AS revenue_share
FROM (SELECT customer_status, CAST(count(*) AS BIGINT) AS customer_count, sum({cents('total_revenue')}) AS rev_c
      FROM (SELECT *, ntile(5) OVER (ORDER BY {REV_DESC}) AS q FROM enriched) WHERE q = 1
      GROUP BY customer_status)"""
)

PUBLISH_REPORT_VIEWS = "SELECT view_name FROM (VALUES " + ", ".join(
    f"('vw_{n}')"
    for n in [
        "business_metrics",
        "revenue_by_category",
        "churn_by_state",
        "top_revenue_drivers",
        "tenure_revenue_trend",
        "churn_reasons",
        "customer_segmentation",
        "contract_performance",
        "cohort_analysis",
        "revenue_trends",
        "churn_risk_score",
        "customer_value_segmentation",
        "service_adoption",
        "service_adoption_summary",
    ]
) + ") t(view_name)"

TENURE_SURVIVAL_CTES = """
leaving AS (SELECT contract, tenure_in_months AS t, count(*) AS n, count(*) FILTER (WHERE customer_status = 'Churned') AS gone
  FROM enriched WHERE tenure_in_months >= 0 GROUP BY ALL),
at_risk AS (SELECT a.contract, a.t, a.gone, sum(b.n) AS at_risk FROM leaving a JOIN leaving b
  ON a.contract IS NOT DISTINCT FROM b.contract AND b.t >= a.t GROUP BY ALL),
curve AS (SELECT a.contract, a.t, a.at_risk, a.gone, product(1 - b.gone / b.at_risk) AS s FROM at_risk a JOIN at_risk b
  ON a.contract IS NOT DISTINCT FROM b.contract AND b.t <= a.t GROUP BY ALL)"""

TENURE_SURVIVAL = f"""WITH {ENRICHED_CTES}, {TENURE_SURVIVAL_CTES}
SELECT contract, t AS tenure_in_months, CAST(at_risk AS BIGINT) AS at_risk, gone AS churned_count,
  s AS survival_probability FROM curve"""

EXPECTED_CUSTOMER_REVENUE = f"""WITH {ENRICHED_CTES}, {TENURE_SURVIVAL_CTES},
months AS (SELECT a.contract, a.t, k, min(b.s) / any_value(a.s) AS p FROM curve a, range(1, 13) r(k), curve b
  WHERE a.contract IS NOT DISTINCT FROM b.contract AND b.t <= a.t + k GROUP BY ALL),
expected AS (SELECT contract, t, sum(p) AS m FROM months GROUP BY ALL)
SELECT customer_id, e.contract, CAST(monthly_charge AS DOUBLE) AS monthly_charge, m AS expected_months,
  CAST(monthly_charge AS DOUBLE) * m AS expected_revenue
FROM enriched e LEFT JOIN expected x ON e.contract IS NOT DISTINCT FROM x.contract AND tenure_in_months = t
WHERE customer_status IS DISTINCT FROM 'Churned'"""

EVENTS_BEFORE_CHURN = f"""WITH known AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM subscriber_events
    ORDER BY event_id, received_at) WHERE customer_id IS NOT NULL),
outcomes AS (SELECT event_id, customer_id, event_time AS t, customer_status AS outcome FROM known
  WHERE event_type = 'status_change' AND customer_status IN ('Churned', 'Stayed')),
grid AS (SELECT event_type, o.* FROM (SELECT DISTINCT event_type FROM known), outcomes o),
judged AS (SELECT event_type, outcome, EXISTS (SELECT 1 FROM known k WHERE k.customer_id = g.customer_id
    AND k.event_type = g.event_type AND k.event_time < g.t AND k.event_time >= g.t - INTERVAL 2592000 SECONDS) AS hit
  FROM grid g)
SELECT event_type, outcome, count(*) AS outcome_events, count(*) FILTER (WHERE hit) AS preceded_events,
  {rate("count(*) FILTER (WHERE hit)")} AS preceded_share FROM judged GROUP BY ALL"""

PLAN_CHANGE_REVENUE = f"""WITH {CUSTOMER_CTES},
changes AS (SELECT *, lag(monthly_charge) OVER (PARTITION BY customer_id ORDER BY event_time, event_id) AS previous
  FROM (SELECT DISTINCT ON (event_id) * FROM subscriber_events ORDER BY event_id, received_at)
  WHERE event_type = 'plan_change' AND customer_id IS NOT NULL AND monthly_charge IS NOT NULL),
priced AS (SELECT c.event_time, c.contract, c.monthly_charge AS fee, coalesce(previous,
    CASE WHEN s.loaded_at < c.event_time THEN CAST(s.monthly_charge AS DECIMAL(10,2)) END) AS old
  FROM changes c LEFT JOIN customer_src s USING (customer_id))
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, contract, count(*) AS plan_changes,
  count(old) AS priced_changes, count(*) FILTER (WHERE fee > old) AS raised, count(*) FILTER (WHERE fee < old) AS lowered,
  CAST(sum(fee - old) AS DOUBLE) AS net_monthly_charge FROM priced GROUP BY ALL"""

_SEGMENT_ATTRIBUTES = sorted(
    {c for c in CUSTOMER_COLUMNS if c not in INTEGER_COLUMNS and c not in MONEY_COLUMNS}
    - {"customer_id", "customer_status", "churn_category", "churn_reason"}
    | {"revenue_category", "tenure_category", "age_group"}
)

CHURN_SEGMENT_SEARCH = f"""WITH {ENRICHED_CTES},
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_status = 'Churned') AS c FROM enriched),
long_rows AS (SELECT customer_id, customer_status, unnest({_SEGMENT_ATTRIBUTES}) AS name,
  unnest([{", ".join(_SEGMENT_ATTRIBUTES)}]) AS value FROM enriched),
counts AS (SELECT a.name AS attribute_1, a.value AS value_1, b.name AS attribute_2, b.value AS value_2,
    count(*) AS k, count(*) FILTER (WHERE a.customer_status = 'Churned') AS gone
  FROM long_rows a JOIN long_rows b ON a.customer_id = b.customer_id AND a.name < b.name GROUP BY ALL)
SELECT attribute_1, value_1, attribute_2, value_2, k AS customer_count, gone AS churned_count,
  {rounded("100 * gone", "k", 2)} AS churn_rate,
  {rounded("CAST(gone * n - k * c AS HUGEINT)", "n", 2)} AS excess_churners
FROM counts, totals"""


def customer_table_totals(loaded_before: str) -> str:
    """The headline KPIs of the customer table built from rows loaded before a timestamp."""
    loaded = CUSTOMER_CTES.replace("FROM subscriber_extract WHERE", f"FROM subscriber_extract WHERE loaded_at < '{loaded_before}' AND")
    return f"""WITH {loaded}
SELECT count(*) AS total_customers, CAST(sum(total_revenue) AS DOUBLE) AS total_revenue,
  count(*) FILTER (WHERE customer_status = 'Churned') AS churned_customers, count(*) FILTER (WHERE customer_status = 'Stayed') AS retained_customers,
  {rate("count(*) FILTER (WHERE customer_status = 'Churned')")} AS churn_rate FROM customer"""

_FIRST_DELIVERIES = "SELECT DISTINCT ON (event_id) * FROM subscriber_events ORDER BY event_id, received_at"

UNPAID_CHARGES_BY_AGE = f"""WITH known AS (SELECT * FROM ({_FIRST_DELIVERIES})
  WHERE event_type IN ('charge', 'payment', 'refund') AND customer_id IS NOT NULL AND amount IS NOT NULL),
credits AS (SELECT customer_id, sum(abs(amount)) AS c FROM known WHERE NOT (event_type = 'charge' AND amount > 0) GROUP BY ALL),
charges AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS total
  FROM known WHERE event_type = 'charge' AND amount > 0),
unpaid AS (SELECT customer_id, event_time, least(amount, total - coalesce(c, 0)) AS rest,
    epoch_us((SELECT max(event_time) FROM subscriber_events)) - epoch_us(event_time) AS age
  FROM charges LEFT JOIN credits USING (customer_id) WHERE total > coalesce(c, 0)),
days AS (SELECT *, age / 86400000000.0 AS d FROM unpaid)
SELECT customer_id, CAST(sum(rest) AS DOUBLE) AS unpaid_total,
  CAST(coalesce(sum(rest) FILTER (WHERE d <= 30), 0) AS DOUBLE) AS unpaid_30,
  CAST(coalesce(sum(rest) FILTER (WHERE d > 30 AND d <= 60), 0) AS DOUBLE) AS unpaid_60,
  CAST(coalesce(sum(rest) FILTER (WHERE d > 60 AND d <= 90), 0) AS DOUBLE) AS unpaid_90,
  CAST(coalesce(sum(rest) FILTER (WHERE d > 90), 0) AS DOUBLE) AS unpaid_older,
  min(event_time) AS oldest_unpaid_at FROM days GROUP BY customer_id"""

RETURNS_AFTER_CHURN = f"""WITH known AS (SELECT * FROM ({_FIRST_DELIVERIES}) WHERE event_type = 'status_change'
    AND customer_id IS NOT NULL AND customer_status IN ('Churned', 'Stayed', 'Joined')),
ordered AS (SELECT *, lag(customer_status) OVER w AS previous FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, event_id)),
departures AS (SELECT *, (SELECT min(k.event_time) FROM known k WHERE k.customer_id = o.customer_id AND k.customer_status <> 'Churned'
    AND (k.event_time, k.event_id) > (o.event_time, o.event_id)) AS back
  FROM ordered o WHERE customer_status = 'Churned' AND previous IS DISTINCT FROM 'Churned')
SELECT churn_category, churn_reason, count(*) AS departures, count(back) AS returns, {rate("count(back)")} AS return_rate,
  median((epoch_us(back) - epoch_us(event_time)) / 86400000000.0) AS median_days_away FROM departures GROUP BY ALL"""

RECURRING_REVENUE_BRIDGE = f"""WITH {CUSTOMER_CTES},
changes AS (
  SELECT customer_id, loaded_at AS since, 0 AS source, 0 AS id, CAST(monthly_charge AS DECIMAL(10,2)) AS fee, customer_status AS status FROM customer_src
  UNION ALL SELECT customer_id, event_time, 1, event_id, CASE WHEN event_type = 'plan_change' THEN monthly_charge END,
    CASE WHEN event_type = 'status_change' AND customer_status IN ('Churned', 'Stayed', 'Joined') THEN customer_status END
  FROM ({_FIRST_DELIVERIES}) WHERE customer_id IN (SELECT customer_id FROM customer_src)),
months AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(since) FROM changes)),
    (SELECT max(event_time) FROM subscriber_events), INTERVAL 1 MONTH)) AS m),
held AS (SELECT m, customer_id, arg_max(fee, (since, source, id)) FILTER (WHERE fee IS NOT NULL) AS fee,
    arg_max(status, (since, source, id)) FILTER (WHERE status IS NOT NULL) AS status
  FROM months JOIN changes ON since < m + INTERVAL 1 MONTH GROUP BY ALL),
paid AS (SELECT m, customer_id, CASE WHEN status IS DISTINCT FROM 'Churned' THEN fee END AS p FROM held),
steps AS (SELECT *, lag(p) OVER w AS b, count(p) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ever
  FROM paid WINDOW w AS (PARTITION BY customer_id ORDER BY m))
SELECT CAST(m AS DATE) AS month_start, CAST(coalesce(sum(b), 0) AS DOUBLE) AS opening_fees,
  CAST(coalesce(sum(p) FILTER (WHERE b IS NULL AND ever = 0), 0) AS DOUBLE) AS started,
  CAST(coalesce(sum(p) FILTER (WHERE b IS NULL AND ever > 0), 0) AS DOUBLE) AS returned,
  CAST(coalesce(sum(p - b) FILTER (WHERE p > b), 0) AS DOUBLE) AS raised,
  CAST(coalesce(sum(p - b) FILTER (WHERE p < b), 0) AS DOUBLE) AS lowered,
  CAST(coalesce(sum(-b) FILTER (WHERE p IS NULL), 0) AS DOUBLE) AS ended,
  CAST(coalesce(sum(p), 0) AS DOUBLE) AS closing_fees
FROM steps GROUP BY m HAVING m >= (SELECT min(m) FROM paid WHERE p IS NOT NULL)"""

_LOWER = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPELLED = [c for c in CUSTOMER_COLUMNS if c not in INTEGER_COLUMNS and c not in MONEY_COLUMNS]
_SPELLINGS = ", ".join(
    f"s_{c} AS (SELECT {_LOWER.format(c)} AS k, trim({c}, ' ') AS v FROM subscriber_extract WHERE {c} IS NOT NULL"
    f" GROUP BY k, v QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, v) = 1)"
    for c in _SPELLED
)
_RESPELLED = ", ".join(f"(SELECT v FROM s_{c} WHERE k = {_LOWER.format('e.' + c)}) AS {c}" for c in _SPELLED)

STANDARDIZE_SUBSCRIBER_TABLE = f"""WITH {_SPELLINGS}, respelled AS (SELECT * REPLACE ({_RESPELLED}) FROM subscriber_extract e),
{LOAD_SUBSCRIBER_TABLE.removeprefix("WITH ").replace("subscriber_extract", "respelled")}"""

DUPLICATE_EVENT_IDS = """SELECT event_id, count(*) AS delivery_count, count(DISTINCT received_at) AS distinct_deliveries,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM subscriber_events GROUP BY event_id HAVING count(*) > 1"""

EVENT_NULL_PROFILE = "SELECT event_type, count(*) AS total_rows, " + ", ".join(
    f"count_if({c} IS NULL) AS null_{c}"
    for c in (
        "customer_id",
        "customer_status",
        "contract",
        "monthly_charge",
        "amount",
        "churn_category",
        "churn_reason",
        "channel",
        "note",
    )
) + " FROM subscriber_events GROUP BY event_type"

LATE_SUBSCRIBER_EVENTS = f"""SELECT event_id, customer_id, event_type, event_time, received_at,
  epoch_us(received_at) - epoch_us(event_time) AS lateness_us
FROM ({_FIRST_DELIVERIES}) WHERE received_at > event_time + INTERVAL 3 DAY"""

CHURN_EVENTS_BY_MONTH = """SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, churn_category,
  count(DISTINCT customer_id) AS churned_customers, count(DISTINCT event_id) AS churn_events
FROM subscriber_events WHERE event_type = 'status_change' AND customer_status = 'Churned' AND customer_id IS NOT NULL
GROUP BY ALL"""

ORPHAN_EVENTS = f"""WITH {CUSTOMER_CTES} SELECT customer_id, count(DISTINCT event_id) AS event_count,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM subscriber_events WHERE customer_id NOT IN (SELECT customer_id FROM customer_src) GROUP BY customer_id"""

STATUS_MISMATCHES = f"""WITH {CUSTOMER_CTES},
latest_status AS (SELECT DISTINCT ON (customer_id) customer_id, customer_status AS event_status, event_time FROM subscriber_events
  WHERE event_type = 'status_change' AND customer_status IN ('Churned', 'Stayed', 'Joined')
  ORDER BY customer_id, event_time DESC, event_id DESC)
SELECT customer_id, c.customer_status AS extract_status, event_status, event_time, loaded_at, event_time > loaded_at AS event_after_load
FROM customer_src c JOIN latest_status USING (customer_id) WHERE c.customer_status IS DISTINCT FROM event_status"""

EXTRACT_FILE_QUALITY = f"""SELECT e.extract_file, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_extract) d WHERE d.extract_file IS NOT DISTINCT FROM e.extract_file)
    AS repeated_rows,
  count(DISTINCT customer_id) AS distinct_customers, count_if(NOT ({ROW_OK})) AS rejected_rows,
  coalesce(e.extract_file IN (SELECT file_name FROM extract_manifest WHERE file_name IS NOT NULL), false) AS in_manifest
FROM subscriber_extract e GROUP BY e.extract_file"""


def _broken_rules() -> str:
    rules = {"null_key": "customer_id IS NULL"}
    rules |= {f"too_long:{c}": f"length({c}) > {limit}" for c, limit in STRING_LIMITS.items()}
    rules |= {f"int_range:{c}": f"{c} NOT BETWEEN -2147483648 AND 2147483647" for c in INTEGER_COLUMNS}
    rules |= {f"money_range:{c}": f"abs({c}) >= 100000000" for c in MONEY_COLUMNS}
    return " UNION ALL ".join(
        f"SELECT customer_id, extract_file, loaded_at, '{rule}' AS rule FROM subscriber_extract WHERE {broken}"
        for rule, broken in rules.items()
    )


QUARANTINE_SUBSCRIBER_ROWS = f"""WITH {CUSTOMER_CTES} {_broken_rules()}
UNION ALL SELECT customer_id, extract_file, loaded_at, 'duplicate_key' FROM accepted
  WHERE customer_id NOT IN (SELECT customer_id FROM customer_src)"""
