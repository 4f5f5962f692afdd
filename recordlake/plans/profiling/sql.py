"""Plain SQL equivalents of the exact profiling queries."""

from recordlake.plans.common_sql import (
    COUNTRY,
    CURRENT_ROWS,
    INCOME,
    normalize_code,
    count_where,
    is_phone,
    collapse_whitespace,
    strip,
    upper,
)
from recordlake.schema import TEXT_FIELDS

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {count_where(f'{name} IS NULL')} AS null_rows,
           {count_where(f"{strip(name)} = ''")} AS blank_rows,
           {count_where(f"{strip(name)} != '' AND {strip(name)} != {name}")} AS padded_rows,
           count(DISTINCT {name}) AS distinct_values, min(length({name}))::INT AS min_length,
           max(length({name}))::INT AS max_length,
           (SELECT {name} FROM audit_records WHERE {name} IS NOT NULL
               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
           (SELECT count(*) FROM audit_records WHERE {name} IS NOT NULL
               GROUP BY {name} ORDER BY 1 DESC LIMIT 1) AS top_rows
    FROM audit_records""" for name in TEXT_FIELDS)

PHONE_FORMAT_PROFILE = """
SELECT regexp_replace(regexp_replace(telefone_cliente, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT cod_cliente) AS customers, count(*) / sum(count(*)) OVER () AS share,
       shape = '(99)99999-9999' AS is_valid
FROM update_history WHERE telefone_cliente IS NOT NULL GROUP BY shape
"""

PHONE_REPAIR = f"""
SELECT record_id, cod_cliente, telefone_cliente,
       CASE WHEN length(national) = 11 THEN '(' || national[1:2] || ')' || national[3:7] || '-' || national[8:11] END
           AS repaired_phone
FROM (SELECT *, regexp_replace(telefone_cliente, '[^0-9]', '', 'g') AS digits,
             CASE WHEN length(digits) = 13 AND digits LIKE '55%' THEN digits[3:] ELSE digits END AS national
      FROM update_history WHERE telefone_cliente IS NOT NULL AND NOT {is_phone('telefone_cliente')})
"""

CITY_SPELLING_VARIANTS = f"""
SELECT spelling, first_value(spelling) OVER (PARTITION BY city ORDER BY row_count DESC, spelling) AS standard_spelling,
       row_count, sum(row_count) OVER (PARTITION BY city)::BIGINT AS city_rows
FROM (SELECT nm_cidade_cliente AS spelling, count(*) AS row_count,
             {upper(f"strip_accents({collapse_whitespace('nm_cidade_cliente')})")} AS city
      FROM update_history WHERE {strip('nm_cidade_cliente')} != '' GROUP BY nm_cidade_cliente)
"""

INCOME_OUTLIERS = f"""
WITH customers AS (
    SELECT cod_cliente, {COUNTRY} AS country, coalesce({normalize_code('tp_pessoa')}, 'UNKNOWN') AS person_type, vl_renda
    FROM {CURRENT_ROWS} WHERE {INCOME} IS NOT NULL),
quartiles AS (
    SELECT country, person_type, quantile_disc(vl_renda, 0.25) AS q1, quantile_disc(vl_renda, 0.75) AS q3
    FROM customers GROUP BY ALL)
SELECT * FROM customers JOIN quartiles USING (country, person_type)
WHERE vl_renda > q3 + 3 * (q3 - q1) OR vl_renda < q1 - 3 * (q3 - q1)
"""
