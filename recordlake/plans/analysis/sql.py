"""Reference SQL for the analysis queries."""

from recordlake.plans.common_sql import AGE, COMPLETED_YEARS, CURRENT_ROWS

UPDATES_PER_CUSTOMER = """
SELECT cod_cliente, count(*) AS qtd_atualizacoes, count(DISTINCT dt_atualizacao) AS update_days,
       min(dt_atualizacao) AS first_update, max(dt_atualizacao) AS last_update
FROM update_history WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente
"""

TOP_UPDATED_CUSTOMERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, cod_cliente DESC)::INT AS position,
       cod_cliente, count(*) AS qtd_atualizacoes
FROM update_history WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente
QUALIFY position <= 5
"""

_AGE_SUMMARY = "count(age) AS counted, count(*) - count(age) AS ignored, round(avg(age), 2) AS avg_age"

AVERAGE_AGE = f"""
SELECT 'records' AS basis, {_AGE_SUMMARY} FROM (SELECT {AGE} AS age FROM update_history)
UNION ALL
SELECT 'customers', {_AGE_SUMMARY} FROM (SELECT {AGE} AS age FROM {CURRENT_ROWS})
"""

CUSTOMER_AGES = f"""
SELECT cod_cliente, dt_nascimento_cliente, {AGE} AS age_years, {COMPLETED_YEARS} AS completed_years
FROM {CURRENT_ROWS}
"""
