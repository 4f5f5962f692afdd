"""Plain SQL equivalents of the exact load monitoring queries."""

from recordlake.plans.common_sql import (
    INCOME,
    NEWEST_FIRST,
    count_where,
    is_phone,
    format_partition,
)
from recordlake.schema import SOURCE_ATTRIBUTES

LOAD_CHANGE_SUMMARY = f"""
WITH brought AS (
    SELECT * FROM update_history WHERE cod_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_cliente, dt_carga ORDER BY {NEWEST_FIRST}) = 1),
effects AS (
    SELECT later.dt_carga,
           CASE WHEN known.record_id IS NULL THEN 'new'
                WHEN later.dt_atualizacao < known.dt_atualizacao
                  OR (later.dt_atualizacao IS NULL AND known.dt_atualizacao IS NOT NULL) THEN 'outdated'
                WHEN {' OR '.join(f'later.{name} IS DISTINCT FROM known.{name}' for name in SOURCE_ATTRIBUTES)}
                    THEN 'changed'
                ELSE 'unchanged' END AS effect
    FROM brought later LEFT JOIN brought known
        ON later.cod_cliente = known.cod_cliente AND known.dt_carga < later.dt_carga
    QUALIFY row_number() OVER (PARTITION BY later.record_id ORDER BY known.dt_atualizacao DESC NULLS LAST,
        known.record_id DESC) = 1
    UNION ALL
    SELECT dt_carga, 'keyless' FROM update_history WHERE cod_cliente IS NULL)
SELECT dt_carga, {count_where("effect = 'new'")} AS new_customers,
       {count_where("effect = 'changed'")} AS changed_customers,
       {count_where("effect = 'unchanged'")} AS unchanged_customers,
       {count_where("effect = 'outdated'")} AS outdated_customers,
       {count_where("effect = 'keyless'")} AS keyless_rows
FROM effects GROUP BY dt_carga
"""

LATE_ARRIVING_UPDATES = """
SELECT record_id, cod_cliente, dt_carga, dt_atualizacao,
       max(dt_atualizacao) OVER (PARTITION BY cod_cliente ORDER BY dt_carga
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS newest_known,
       (newest_known - dt_atualizacao)::INT AS days_behind
FROM update_history WHERE cod_cliente IS NOT NULL AND dt_atualizacao <= dt_carga
QUALIFY dt_atualizacao < newest_known
"""

LAYER_RECONCILIATION = f"""
SELECT {format_partition('dt_carga')} AS anomesdia, count(*) AS bronze_rows, {count_where('chosen')} AS silver_rows,
       {count_where('NOT chosen AND cod_cliente IS NOT NULL')} AS superseded_rows,
       {count_where('NOT chosen AND cod_cliente IS NULL')} AS keyless_dropped,
       {count_where('chosen AND telefone_cliente IS NOT NULL AND NOT good')} AS phones_nulled,
       {count_where('chosen AND cod_cliente IS NOT NULL AND NOT good AND any_good')} AS good_phones_lost
FROM (SELECT *, {is_phone('telefone_cliente')} AS good,
    bool_or(good) OVER (PARTITION BY dt_carga, cod_cliente) AS any_good,
             row_number() OVER (PARTITION BY dt_carga, cod_cliente ORDER BY {NEWEST_FIRST}) = 1 AS chosen
      FROM update_history)
GROUP BY dt_carga
"""


def _lag_percentile(percent: int) -> str:
    return f"list_sort(list(days) FILTER (WHERE days >= 0))[(timed_rows * {percent} + 99) // 100]"


LOAD_TIMELINESS = f"""
SELECT dt_carga, {count_where('days >= 0')} AS timed_rows, {count_where('days IS NULL')} AS undated_rows,
       {count_where('days < 0')} AS future_rows, {count_where('days > 7')} AS late_rows,
       {_lag_percentile(50)} AS median_lag, {_lag_percentile(95)} AS p95_lag, {_lag_percentile(99)} AS p99_lag,
       max(days) FILTER (WHERE days >= 0) AS max_lag
FROM (SELECT dt_carga, (dt_carga - dt_atualizacao)::INT AS days FROM update_history)
GROUP BY dt_carga
"""

LOAD_VOLUME_ANOMALIES = """
WITH delivered AS (SELECT date_trunc('week', dt_carga)::DATE AS week_start, count(*) AS n FROM update_history
    GROUP BY 1),
weeks AS (SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM delivered),
volumes AS (SELECT week_start, coalesce(n, 0) AS row_count FROM weeks LEFT JOIN delivered USING (week_start))
SELECT week_start, row_count,
       median(row_count::DOUBLE) OVER (ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM volumes
"""

INCOME_DRIFT_BY_LOAD = f"""
WITH incomes AS (SELECT dt_carga, vl_renda FROM update_history WHERE {INCOME} IS NOT NULL),
loads AS (
    SELECT dt_carga, count(*) AS incomes, quantile_disc(vl_renda, 0.5) AS median_income,
           lag(dt_carga) OVER (ORDER BY dt_carga) AS previous_load
    FROM incomes GROUP BY dt_carga),
pooled AS (
    SELECT loads.dt_carga, vl_renda, (incomes.dt_carga = loads.dt_carga)::INT AS own
    FROM loads JOIN incomes ON incomes.dt_carga IN (loads.dt_carga, loads.previous_load)
    WHERE previous_load IS NOT NULL),
gaps AS (
    SELECT dt_carga, abs(sum(own) OVER up_to / sum(own) OVER whole - sum(1 - own) OVER up_to / sum(1 - own) OVER whole)
           AS gap
    FROM pooled WINDOW whole AS (PARTITION BY dt_carga), up_to AS (PARTITION BY dt_carga ORDER BY vl_renda))
SELECT loads.*, (SELECT max(gap) FROM gaps WHERE gaps.dt_carga = loads.dt_carga) AS distance FROM loads
"""
