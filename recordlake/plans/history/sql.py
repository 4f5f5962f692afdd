"""SQL implementations of the history queries."""

from recordlake.plans.common_sql import (
    INCOME,
    NEWEST_FIRST,
    SOURCE_ATTRIBUTES_SQL,
    PERSON_TYPE,
    SILVER_VALUES,
    TODAY,
    VALID_PHONE,
    normalize_code,
    count_where,
    concat_names_where,
)
from recordlake.plans.history.queries import AS_OF_DATE
from recordlake.schema import ATTRIBUTES, SOURCE_ATTRIBUTES

_DATED_UPDATES = "(SELECT * FROM update_history WHERE cod_cliente IS NOT NULL AND dt_atualizacao IS NOT NULL)"

CUSTOMERS_AS_OF_DATE = f"""
WITH counting AS (SELECT * FROM {_DATED_UPDATES} WHERE dt_atualizacao <= DATE '{AS_OF_DATE}'),
known AS (
    SELECT * FROM counting WHERE dt_carga <= DATE '{AS_OF_DATE}'
    QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY {NEWEST_FIRST}) = 1)
SELECT cod_cliente, record_id, {SILVER_VALUES},
       EXISTS (SELECT 1 FROM counting later
               WHERE later.cod_cliente = known.cod_cliente AND later.dt_carga > DATE '{AS_OF_DATE}'
                 AND later.dt_atualizacao > known.dt_atualizacao) AS corrected_later
FROM known
"""

CUSTOMER_VERSION_HISTORY = f"""
WITH daily AS (
    SELECT cod_cliente, {SILVER_VALUES} FROM {_DATED_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY cod_cliente, dt_atualizacao ORDER BY record_id DESC) = 1),
openings AS (
    SELECT * FROM daily WINDOW timeline AS (PARTITION BY cod_cliente ORDER BY dt_atualizacao)
    QUALIFY row_number() OVER timeline = 1
         OR {' OR '.join(f'{name} IS DISTINCT FROM lag({name}) OVER timeline' for name in ATTRIBUTES)})
SELECT cod_cliente, row_number() OVER timeline AS version, dt_atualizacao AS valid_from,
       lead(dt_atualizacao) OVER timeline AS valid_to, {', '.join(ATTRIBUTES)}
FROM openings WINDOW timeline AS (PARTITION BY cod_cliente ORDER BY dt_atualizacao)
"""

CUSTOMER_FIELD_CHANGES = f"""
SELECT record_id, cod_cliente, lag(record_id) OVER timeline AS previous_record_id,
       (dt_atualizacao - lag(dt_atualizacao) OVER timeline)::INT AS days_since_previous,
       {concat_names_where({name: f'{name} IS DISTINCT FROM lag({name}) OVER timeline' for name in SOURCE_ATTRIBUTES})}
           AS changed_fields
FROM {_DATED_UPDATES} WINDOW timeline AS (PARTITION BY cod_cliente ORDER BY dt_atualizacao, record_id)
QUALIFY previous_record_id IS NOT NULL
"""


def _latest_non_null(value: str) -> str:
    return f"first({value} ORDER BY {NEWEST_FIRST}) FILTER (WHERE {value} IS NOT NULL)"


CUSTOMER_LAST_GOOD_VALUES = f"""
SELECT cod_cliente, {_latest_non_null('name')} AS nm_cliente, {_latest_non_null('phone')} AS num_telefone_cliente,
       {_latest_non_null('born')} AS dt_nascimento_cliente, {_latest_non_null('kind')} AS tp_pessoa, {_latest_non_null('income')} AS vl_renda,
       count(phone) > 0 AND first(phone IS NULL ORDER BY {NEWEST_FIRST}) AS phone_recovered
FROM (SELECT cod_cliente, dt_atualizacao, record_id, {normalize_code('nm_cliente')} AS name, {VALID_PHONE} AS phone,
             CASE WHEN dt_nascimento_cliente <= {TODAY} THEN dt_nascimento_cliente END AS born,
             {PERSON_TYPE} AS kind, {INCOME} AS income
      FROM update_history WHERE cod_cliente IS NOT NULL)
GROUP BY cod_cliente
"""

LATEST_TIE_CONFLICTS = f"""
SELECT cod_cliente, dt_atualizacao, count(*) AS tied_rows, count(DISTINCT ({SOURCE_ATTRIBUTES_SQL})) AS variants,
       {concat_names_where({name: f'count(DISTINCT [{name}]) > 1' for name in SOURCE_ATTRIBUTES})} AS conflicting_fields,
       max(record_id) AS chosen_record_id
FROM (SELECT * FROM update_history WHERE cod_cliente IS NOT NULL
      QUALIFY rank() OVER (PARTITION BY cod_cliente ORDER BY dt_atualizacao DESC NULLS LAST) = 1)
GROUP BY cod_cliente, dt_atualizacao HAVING variants > 1
"""

HISTORY_CONSISTENCY = f"""
SELECT cod_cliente, count(DISTINCT dt_nascimento_cliente) AS birth_dates, count(DISTINCT {PERSON_TYPE}) AS person_types,
       {count_where('dt_atualizacao < dt_nascimento_cliente')} AS updates_before_birth,
       {count_where('dt_atualizacao > dt_carga')} AS updates_after_load
FROM update_history WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente
HAVING birth_dates > 1 OR person_types > 1 OR updates_before_birth > 0 OR updates_after_load > 0
"""

STALE_CUSTOMERS = f"""
SELECT cod_cliente, max(dt_atualizacao) FILTER (WHERE dt_atualizacao <= {TODAY}) AS last_update,
       ({TODAY} - last_update)::INT AS days_stale, bool_or(recent) AS in_recent_loads
FROM (SELECT cod_cliente, dt_atualizacao, false AS recent FROM silver_base
      UNION ALL SELECT cod_cliente, dt_atualizacao, true FROM update_history)
WHERE cod_cliente IS NOT NULL GROUP BY cod_cliente HAVING days_stale IS NULL OR days_stale > 365
"""
