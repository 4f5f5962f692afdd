"""Plain SQL equivalents of the audit queries."""

from recordlake.plans.audit.records import REQUIRED_FIELDS, RULES
from recordlake.plans.common_sql import (
    NEWEST_FIRST,
    TODAY,
    VALID_PHONE,
    normalize_code,
    count_where,
    is_phone,
    concat_names_where,
    format_partition,
    strip,
    upper,
)
from recordlake.schema import TEXT_FIELDS

_DIGITS = "[0-9]+(_[0-9]+)*"
_NUMBER = (
    rf"[+-]?(({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})(e[+-]?{_DIGITS})?|inf|infinity)"
)


def _parse_iso_date(text: str) -> str:
    compact = f"replace({text}, '-', '')"
    year = f"try_cast({compact}[1:4] AS INT)"
    week = f"try_cast({compact}[6:7] AS INT)"
    weekday = f"coalesce(try_cast({compact}[8:8] AS INT), 1)"
    jan_4 = f"make_date({year}, 1, 4)"
    week_date = f"({jan_4} + (7 * ({week} - 1) + {weekday} - isodow({jan_4}))::INT)"
    return f"""
        CASE WHEN {text} LIKE '0000%' THEN NULL
             WHEN regexp_full_match({text}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_cast({compact}[1:4] || '-' || {compact}[5:6] || '-' || {compact}[7:8] AS DATE)
             WHEN regexp_full_match({text}, '[0-9]{{4}}(W[0-9]{{2}}[1-7]?|-W[0-9]{{2}}(-[1-7])?)')
             THEN CASE WHEN isoyear({week_date}) = {year} AND year({week_date}) <= 9999 THEN {week_date} END END"""


def judged(relation: str, id_cols: str = "record_id") -> str:
    """Build a ``WITH`` clause defining ``judged`` from a relation with ``id_cols`` and the thirteen text fields."""
    stripped_cols = ", ".join(
        f"coalesce({strip(name)}, '') AS {name}" for name in TEXT_FIELDS
    )
    return f"""
WITH stripped AS MATERIALIZED (
    SELECT {id_cols}, {stripped_cols}, coalesce({strip('coalesce(num_telefone_cliente, telefone_cliente)')}, '') AS phone
    FROM {relation}),
parsed AS MATERIALIZED (
    SELECT *, {_parse_iso_date('dt_nascimento_cliente')} AS birth_date, {_parse_iso_date('dt_atualizacao')} AS update_date,
           CASE WHEN regexp_full_match(lower(vl_renda), '{_NUMBER}')
               THEN try_cast(replace(vl_renda, '_', '') AS DOUBLE) END AS income
    FROM stripped),
prepared AS (
    SELECT * REPLACE (coalesce(nullif(anomesdia, ''), {format_partition('update_date')}, '') AS anomesdia),
           parsed.anomesdia = '' AND update_date IS NOT NULL AS partition_backfilled
    FROM parsed),
checked AS (
    SELECT *, {is_phone('phone')} AS phone_ok,
           nm_cliente != '' AND nm_cliente = {upper('nm_cliente')} AS name_ok,
           upper(tp_pessoa) IN ('PF', 'PJ') AS person_type_ok,
           update_date IS NOT NULL AS update_date_ok,
           coalesce(birth_date <= {TODAY}, false) AS birth_date_ok,
           coalesce(income >= 0, false) AS income_ok,
           regexp_full_match(anomesdia, '[0-9]{{8}}') AS partition_ok,
           {concat_names_where({field: f"{field} = ''" for field in REQUIRED_FIELDS})} AS missing_fields
    FROM prepared),
judged AS (
    SELECT *, {concat_names_where({rule: f"NOT {rule}_ok" for rule in RULES})} AS failed_rules,
           missing_fields = '' AND phone_ok AND name_ok AND person_type_ok AND update_date_ok
               AND birth_date IS NOT NULL AND income_ok AND partition_ok AS is_valid
    FROM checked)"""


VALIDATED_CTE = judged("audit_records")

VALIDATION_COUNTS = f"count(*) AS total_rows, {count_where('is_valid')} AS valid_rows, {count_where('NOT is_valid')} AS failed_rows"
DUPLICATE_KEY_COUNT = "(SELECT count(*) FROM (SELECT 1 FROM judged GROUP BY cod_cliente HAVING count(*) > 1)) AS duplicate_keys"
SUMMARY_METRICS = ", ".join(
    [
        VALIDATION_COUNTS,
        *(
            count_where(f"{field} = ''") + f" AS missing_{field}"
            for field in REQUIRED_FIELDS
        ),
        DUPLICATE_KEY_COUNT,
        *(count_where(f"{rule}_ok") + f" AS valid_{rule}" for rule in RULES),
    ]
)
OBSERVATIONS = f"""
    {count_where("anomesdia = ''")} > 0 AS partition_missing,
    {count_where("telefone_cliente != ''")} > 0 AS legacy_phone_present,
    {count_where("NOT is_valid")} = 0 AS all_valid"""

AUDIT_SUMMARY = f"{VALIDATED_CTE} SELECT {SUMMARY_METRICS}, {OBSERVATIONS} FROM judged"

AUDIT_PREPARE_RECORDS = f"""{VALIDATED_CTE}
SELECT record_id, cod_cliente, nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
       dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda, phone, anomesdia, partition_backfilled
FROM judged
"""

AUDIT_PARSE_DATES = f"""{VALIDATED_CTE}
SELECT record_id, birth_date,
       CASE WHEN dt_nascimento_cliente = '' THEN 'missing' WHEN birth_date IS NULL THEN 'invalid' ELSE 'ok' END
           AS birth_status,
       update_date,
       CASE WHEN dt_atualizacao = '' THEN 'missing' WHEN update_date IS NULL THEN 'invalid' ELSE 'ok' END
           AS update_status
FROM judged
"""

AUDIT_RECORD_CHECKS = f"""{VALIDATED_CTE}
SELECT record_id, missing_fields, phone_ok, name_ok, person_type_ok, update_date_ok, birth_date_ok, income_ok,
       partition_ok, is_valid
FROM judged
"""

AUDIT_COMPLETENESS = VALIDATED_CTE + " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {count_where(f"{field} = ''")} AS missing_rows,
           ((2000 * missing_rows + count(*)) // greatest(2 * count(*), 1)) / 10 AS missing_pct
    FROM judged""" for field in REQUIRED_FIELDS)

AUDIT_RULE_TALLIES = VALIDATED_CTE + " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, {count_where(f'{rule}_ok')} AS valid_rows, {count_where(f'NOT {rule}_ok')} AS invalid_rows
    FROM judged""" for rule in RULES)

AUDIT_DUPLICATE_KEYS = f"""{VALIDATED_CTE}
SELECT cod_cliente, count(*) AS row_count, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM judged GROUP BY cod_cliente HAVING count(*) > 1
"""

AUDIT_FAILURE_SAMPLES = f"""{VALIDATED_CTE}
SELECT record_id, ordinal, missing_fields, failed_rules, phone, nm_cliente, {upper('tp_pessoa')} AS tp_pessoa,
       dt_atualizacao, dt_nascimento_cliente, vl_renda, anomesdia
FROM (SELECT *, row_number() OVER (ORDER BY record_id) AS ordinal FROM judged)
WHERE NOT is_valid ORDER BY record_id LIMIT 10
"""

QUALITY_TREND_BY_PARTITION = VALIDATED_CTE + " UNION ALL ".join(f"""
    SELECT CASE WHEN partition_ok THEN anomesdia ELSE 'invalid' END AS anomesdia, '{rule}' AS rule,
           count(*) AS total_rows,
           {count_where(f'NOT {rule}_ok')} AS invalid_rows, invalid_rows / total_rows AS invalid_share,
           (SELECT {count_where(f'NOT {rule}_ok')} / count(*) FROM judged) AS overall_share
    FROM judged GROUP BY 1""" for rule in RULES)

QUALITY_LOAD_ALERTS = f"""
SELECT anomesdia, rule, total_rows, invalid_rows, invalid_share, (all_invalid - invalid_rows) / others AS usual_share,
       (invalid_share - usual_share) / sqrt(pooled * (1 - pooled) * (1 / total_rows + 1 / others)) AS z_score
FROM (SELECT *, sum(invalid_rows) OVER same_rule AS all_invalid, sum(total_rows) OVER same_rule - total_rows AS others,
             sum(invalid_rows) OVER same_rule / sum(total_rows) OVER same_rule AS pooled
      FROM ({QUALITY_TREND_BY_PARTITION}) WHERE anomesdia != 'invalid' WINDOW same_rule AS (PARTITION BY rule))
WHERE others > 0 AND invalid_rows >= 10 AND invalid_share >= 2 * usual_share AND z_score >= 4
"""


def _repair_date(text: str) -> str:
    date_part = f"regexp_replace({text}, '[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$', '')"
    return f"""
        CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {text} NOT LIKE '%/0000'
             THEN try_strptime({text}, '%d/%m/%Y')::DATE::TEXT
             WHEN regexp_full_match({date_part}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {text} NOT LIKE '0000%'
             THEN try_cast({date_part} AS DATE)::TEXT END"""


_PHONE_TEXT = f"coalesce(nullif({strip('num_telefone_cliente')}, ''), telefone_cliente)"
_PHONE_DIGITS = f"regexp_replace({_PHONE_TEXT}, '[^0-9]', '', 'g')"
_NORMALIZED_VALUES = {
    "nm_cliente": normalize_code("nm_cliente"),
    "num_telefone_cliente": f"""
        CASE WHEN regexp_full_match({_PHONE_DIGITS}, '(55)?[0-9]{{11}}')
             THEN format('({{}}){{}}-{{}}', {_PHONE_DIGITS}[-11:-10], {_PHONE_DIGITS}[-9:-5], {_PHONE_DIGITS}[-4:])
        END""",
    "dt_nascimento_cliente": _repair_date(strip("dt_nascimento_cliente")),
    "dt_atualizacao": _repair_date(strip("dt_atualizacao")),
    "tp_pessoa": f"CASE {normalize_code('tp_pessoa')} WHEN 'F' THEN 'PF' WHEN 'J' THEN 'PJ' END",
    "vl_renda": rf"""
        CASE WHEN regexp_full_match({strip('vl_renda')}, '(R\$ ?)?[0-9]+([.,][0-9]{{2}})?')
             THEN replace(ltrim({strip('vl_renda')}, 'R$ '), ',', '.') END""",
}
_NEW_VALUES = (
    f"nullif({value}, coalesce({strip(name)}, '')) AS new_{name}"
    for name, value in _NORMALIZED_VALUES.items()
)
_REPAIRED_RECORDS = f"""(
    SELECT * REPLACE ({', '.join(f'coalesce(new_{name}, {name}) AS {name}' for name in _NORMALIZED_VALUES)}),
           {concat_names_where({name: f'new_{name} IS NOT NULL' for name in _NORMALIZED_VALUES})} AS mended_fields
    FROM (SELECT *, {', '.join(_NEW_VALUES)} FROM audit_records))"""

QUALITY_MENDED_RECORDS = f"""{judged(_REPAIRED_RECORDS, "record_id, mended_fields")}
SELECT record_id, mended_fields, {', '.join(_NORMALIZED_VALUES)}, missing_fields, failed_rules, is_valid
FROM judged WHERE mended_fields != ''
"""

QUALITY_FAILURE_PATTERNS = f"""{VALIDATED_CTE}
SELECT missing_fields, failed_rules, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
       min(record_id) AS example_record_id
FROM judged WHERE NOT is_valid GROUP BY missing_fields, failed_rules
"""

QUALITY_GATE_QUARANTINE = f"""{VALIDATED_CTE}
SELECT record_id, 'accepted' AS destination, '' AS reasons, birth_date AS dt_nascimento_cliente,
       update_date AS dt_atualizacao, income AS vl_renda, anomesdia
FROM judged WHERE is_valid AND birth_date_ok
UNION ALL
SELECT record_id, 'quarantine',
       concat_ws(',', CASE WHEN missing_fields != '' THEN 'missing' END, nullif(failed_rules, '')),
       NULL, NULL, NULL, NULL
FROM judged WHERE NOT (is_valid AND birth_date_ok)
"""

_NAME_OK = f"{strip('nm_cliente')} = {normalize_code('nm_cliente')}"
_PHONE_OK = is_phone(strip("telefone_cliente"))
_OTHER_CHECKS_OK = f"""cod_cliente IS NOT NULL AND dt_nascimento_cliente IS NOT NULL AND dt_atualizacao IS NOT NULL
    AND {normalize_code('tp_pessoa')} IN ('PF', 'PJ') AND vl_renda >= 0 AND NOT isnan(vl_renda)"""

QUALITY_BEFORE_AFTER_ETL = f"""
WITH source AS (SELECT * FROM update_history),
bronze AS (SELECT * REPLACE ({upper('nm_cliente')} AS nm_cliente) FROM source),
silver AS (
    SELECT * REPLACE ({VALID_PHONE} AS telefone_cliente) FROM bronze
    QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY {NEWEST_FIRST}) = 1)
""" + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS total_rows,
           {count_where(f'{_NAME_OK} AND {_PHONE_OK} AND {_OTHER_CHECKS_OK}')} AS valid_rows,
           {count_where(_NAME_OK)} AS valid_names, {count_where(_PHONE_OK)} AS valid_phones,
           count(*) - count({normalize_code('telefone_cliente')}) AS missing_phones,
           (SELECT count(*) FROM (SELECT 1 FROM {stage} GROUP BY cod_cliente HAVING count(*) > 1)) AS duplicate_keys
    FROM {stage}""" for stage in ("source", "bronze", "silver")
)
