"""Plain SQL equivalents of the CDC jobs."""

from recordlake.plans.common_sql import (
    BRONZE_VALUES,
    CURRENT_SILVER,
    LATEST_VALID_EVENTS,
    SILVER_VALUES,
    format_partition,
    to_utc,
)

CDC_TO_BRONZE = f"""
SELECT log_pos, op, commit_ts, cod_cliente, {BRONZE_VALUES}, {format_partition(to_utc('captured_ts'))} AS anomesdia,
       CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op' WHEN cod_cliente IS NULL THEN 'no_key'
            WHEN op != 'D' AND row_image IS NULL THEN 'no_image' END AS problem
FROM (SELECT DISTINCT ON (log_pos) *, unnest(row_image) FROM cdc_events)
"""

MIRRORED_CUSTOMERS = f"""
SELECT cod_cliente, {SILVER_VALUES}, {format_partition(to_utc('commit_ts'))} AS anomesdia, log_pos AS last_log_pos
FROM {LATEST_VALID_EVENTS} WHERE op != 'D'
"""

CDC_APPLY_TO_SILVER = f"""
{MIRRORED_CUSTOMERS}
UNION ALL
SELECT *, NULL FROM {CURRENT_SILVER} WHERE cod_cliente NOT IN (SELECT cod_cliente FROM {LATEST_VALID_EVENTS})
"""
