"""Plain SQL queries that produce the same results as the ETL jobs."""

from recordlake.plans.common_sql import (
    BRONZE_VALUES,
    CURRENT_ROWS,
    CURRENT_SILVER,
    NEWEST_FIRST,
    SOURCE_ATTRIBUTES_SQL,
    SILVER_VALUES,
    TODAY,
    TODAY_PARTITION,
    format_partition,
)

SILVER_REBUILD = f"""
SELECT record_id, cod_cliente, {SILVER_VALUES}, {TODAY_PARTITION} AS anomesdia
FROM update_history
QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY {NEWEST_FIRST}) = 1
"""

SILVER_MERGE_UPSERT = f"""
WITH stored AS {CURRENT_SILVER},
incoming AS (SELECT cod_cliente, {SILVER_VALUES}, {format_partition('dt_carga')} AS anomesdia FROM {CURRENT_ROWS}),
winners AS (
    SELECT incoming.*, CASE WHEN stored.cod_cliente IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming LEFT JOIN stored ON incoming.cod_cliente = stored.cod_cliente
    WHERE stored.dt_atualizacao IS NULL OR incoming.dt_atualizacao >= stored.dt_atualizacao)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM stored WHERE cod_cliente NOT IN (SELECT cod_cliente FROM winners)
"""

BRONZE_REMOVE_RESENT = f"""
SELECT min(record_id) AS record_id, cod_cliente, dt_atualizacao, count(*) AS copies,
       min(dt_carga) AS first_load, max(dt_carga) AS last_load
FROM update_history
GROUP BY cod_cliente, dt_atualizacao, {SOURCE_ATTRIBUTES_SQL}
"""

BRONZE_RETENTION = f"""
WITH aged AS (SELECT *, {TODAY} - dt_carga > 180 AS is_old FROM update_history)
SELECT record_id,
       CASE WHEN is_old AND row_number() OVER (PARTITION BY is_old, cod_cliente ORDER BY {NEWEST_FIRST}) > 1
            THEN 'archive' ELSE 'bronze' END AS location,
       cod_cliente, dt_atualizacao, {format_partition('dt_carga')} AS anomesdia
FROM aged
"""

# Maps each compact column to its type and the predicate that valid values must satisfy.
_TYPE_CONSTRAINTS = {
    "cod_cliente": ("int", "cod_cliente BETWEEN -2147483648 AND 2147483647"),
    "nm_cliente": ("varchar(40)", "length(nm_cliente) <= 40"),
    "nm_pais_cliente": ("varchar(30)", "length(nm_pais_cliente) <= 30"),
    "nm_cidade_cliente": ("varchar(30)", "length(nm_cidade_cliente) <= 30"),
    "nm_rua_cliente": ("varchar(60)", "length(nm_rua_cliente) <= 60"),
    "num_casa_cliente": ("smallint", "num_casa_cliente BETWEEN -32768 AND 32767"),
    "num_telefone_cliente": ("varchar(14)", "length(num_telefone_cliente) <= 14"),
    "tp_pessoa": ("char(2)", "length(tp_pessoa) = 2"),
    "vl_renda": (
        "decimal(9,2)",
        "abs(vl_renda) < 1e7 AND round(vl_renda, 2) = vl_renda",
    ),
}
LOAD_TYPE_MISFITS = f"""
WITH bronze AS (SELECT record_id, cod_cliente, {BRONZE_VALUES}, {format_partition('dt_carga')} AS anomesdia FROM update_history)
""" + " UNION ALL ".join(
    f"""SELECT anomesdia, '{name}' AS column_name, '{data_type}' AS column_type, count({name}) AS filled_rows,
               count(*) FILTER (NOT ({predicate})) AS unfit_rows, min(record_id) FILTER (NOT ({predicate})) AS first_record_id
        FROM bronze GROUP BY anomesdia"""
    for name, (data_type, predicate) in _TYPE_CONSTRAINTS.items()
)
