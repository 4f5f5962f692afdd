"""SQL implementations of the Gold tables."""

from recordlake.plans.common_sql import (
    AGE,
    COMPLETED_YEARS,
    COUNTRY,
    CURRENT_ROWS,
    CURRENT_SILVER,
    INCOME,
    PERSON_TYPE,
    VALID_EVENTS,
    TODAY,
    VALID_PHONE,
    normalize_code,
    count_where,
    strip,
    upper,
    to_utc,
)

GOLD_CUSTOMER_PROFILE = f"""
SELECT cod_cliente, {normalize_code('nm_cliente')} AS nm_cliente, {normalize_code('nm_pais_cliente')} AS country,
       {PERSON_TYPE} AS person_type,
       {VALID_PHONE} AS phone, {COMPLETED_YEARS} AS age, {INCOME} AS income, updates, loads, phones_used, last_update
FROM {CURRENT_ROWS} JOIN (
    SELECT cod_cliente, count(*) AS updates, count(DISTINCT dt_carga) AS loads,
           count(DISTINCT {VALID_PHONE}) AS phones_used,
           max(dt_atualizacao) AS last_update
    FROM update_history GROUP BY cod_cliente) USING (cod_cliente)
"""

GOLD_SEGMENT_SUMMARY = f"""
WITH customers AS (
    SELECT {COUNTRY} AS land, coalesce({PERSON_TYPE}, 'UNKNOWN') AS kind, {AGE} AS age, {INCOME} AS income,
           {VALID_PHONE} AS phone
    FROM {CURRENT_ROWS})
""" + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {country} AS country, {person_type} AS person_type, count(*) AS customers,
           avg(age) AS avg_age, avg(income) AS avg_income, count(phone) AS with_phone
    FROM customers GROUP BY ALL HAVING count(*) > 0"""
    for level, country, person_type in [
        ("both", "land", "kind"),
        ("country", "land", "'ALL'"),
        ("person_type", "'ALL'", "kind"),
        ("total", "'ALL'", "'ALL'"),
    ]
)

GOLD_AGE_BANDS = f"""
SELECT coalesce({COMPLETED_YEARS} // 10 * 10, -1) AS band_start, count(*) AS customers,
       {count_where(f"{PERSON_TYPE} = 'PF'")} AS individuals, {count_where(f"{PERSON_TYPE} = 'PJ'")} AS companies,
       count(*) / sum(count(*)) OVER () AS share, quantile_disc({INCOME}, 0.5) AS median_income
FROM {CURRENT_ROWS} GROUP BY band_start
"""

TOP_UPDATED_BY_COUNTRY = f"""
SELECT {COUNTRY} AS country,
       row_number() OVER (PARTITION BY country ORDER BY qtd_atualizacoes DESC, cod_cliente DESC)::INT AS position,
       cod_cliente, {upper('nm_cliente')} AS nm_cliente, qtd_atualizacoes
FROM {CURRENT_ROWS} JOIN (SELECT cod_cliente, count(*) AS qtd_atualizacoes FROM update_history
    GROUP BY 1) USING (cod_cliente)
QUALIFY position <= 5
"""

GOLD_MONTHLY_ACTIVITY = f"""
WITH active AS (
    SELECT cod_cliente, date_trunc('month', dt_atualizacao)::DATE AS month_start, count(*) AS n
    FROM update_history WHERE cod_cliente IS NOT NULL AND dt_atualizacao <= {TODAY} GROUP BY ALL),
firsts AS (SELECT min(month_start) AS first_month FROM active GROUP BY cod_cliente)
SELECT this.month_start, sum(this.n)::BIGINT AS updates, count(*) AS active_customers,
       (SELECT count(*) FROM firsts WHERE first_month = this.month_start) AS new_customers,
       count(before.cod_cliente) AS retained_customers,
       (SELECT count(*) FROM firsts WHERE first_month <= this.month_start) AS customers_to_date
FROM active this LEFT JOIN active before
  ON this.cod_cliente = before.cod_cliente AND this.month_start = before.month_start + INTERVAL 1 MONTH
GROUP BY this.month_start
"""

GOLD_DAILY_CUSTOMER_COUNTS = f"""
WITH changes AS (SELECT cod_cliente, {to_utc('commit_ts')}::DATE AS day, log_pos, op, {COUNTRY} AS country
    FROM {VALID_EVENTS}),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS snapshot_date FROM changes),
states AS (SELECT * FROM changes UNION ALL SELECT cod_cliente, DATE '0001-01-01', NULL, 'I', {COUNTRY}
    FROM {CURRENT_SILVER})
SELECT snapshot_date, country, count(*) AS customers
FROM (SELECT * FROM days JOIN states ON day <= snapshot_date
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, cod_cliente ORDER BY log_pos DESC NULLS LAST) = 1)
WHERE op != 'D' GROUP BY ALL
"""

GOVERNED_CUSTOMER_VIEW = f"""
WITH customers AS {CURRENT_ROWS},
covered AS (
    SELECT user_name, cod_cliente, NOT coalesce(bool_or(see_personal), false) AS masked
    FROM customers JOIN access_grants
      ON access_grants.nm_pais_cliente IS NULL
      OR {upper(strip('access_grants.nm_pais_cliente'))} = {upper(strip('customers.nm_pais_cliente'))}
    GROUP BY ALL)
SELECT user_name, cod_cliente, masked, nm_pais_cliente, tp_pessoa,
       CASE WHEN NOT masked THEN nm_cliente END AS nm_cliente,
       CASE WHEN NOT masked THEN telefone_cliente END AS telefone_cliente,
       CASE WHEN NOT masked THEN dt_nascimento_cliente END AS dt_nascimento_cliente,
       CASE WHEN NOT masked THEN vl_renda END AS vl_renda
FROM covered JOIN customers USING (cod_cliente)
"""
