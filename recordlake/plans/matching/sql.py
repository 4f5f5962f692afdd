"""Brute-force SQL implementations of the matching queries that have exact results."""

from recordlake.plans.common_sql import (
    CURRENT_ROWS,
    NEWEST_FIRST,
    SILVER_VALUES,
    normalize_for_matching,
    is_phone,
)

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
DUPLICATE_CUSTOMER_PAIRS = f"""
WITH customers AS (SELECT cod_cliente, dt_nascimento_cliente, {normalize_for_matching('nm_cliente')} AS name FROM {CURRENT_ROWS}),
pairs AS (
    SELECT a.cod_cliente AS cod_cliente_a, b.cod_cliente AS cod_cliente_b, dt_nascimento_cliente,
           string_split(a.name, '') AS first, string_split(b.name, '') AS second,
           list_distinct(first || second) AS alphabet
    FROM customers a JOIN customers b USING (dt_nascimento_cliente)
    WHERE a.cod_cliente < b.cod_cliente AND abs(length(a.name) - length(b.name)) <= 2)
SELECT cod_cliente_a, cod_cliente_b, dt_nascimento_cliente,
       levenshtein(array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN first], ''),
                   array_to_string([chr(list_position(alphabet, c)::INT) FOR c IN second], ''))::INT AS name_distance
FROM pairs WHERE name_distance <= 2
"""


def _connected_components_cte(edges_sql: str) -> str:
    """Build recursive CTEs in which ``grouped`` maps each linked key to its component's smallest key and size."""
    return f"""
links AS ({edges_sql}),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (SELECT a AS node, a AS other FROM both_ways UNION SELECT node, b FROM reach JOIN both_ways ON other = a),
grouped AS (SELECT node, min(other) AS least_key, count(*) AS size FROM reach GROUP BY node)"""


LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE marks AS (
    SELECT cod_cliente, telefone_cliente AS text, DATE '0001-01-01' AS born, 'phone' AS kind FROM update_history
    WHERE cod_cliente IS NOT NULL AND {is_phone('telefone_cliente')}
    UNION
    SELECT cod_cliente, {normalize_for_matching('nm_cliente')}, dt_nascimento_cliente, 'name' FROM update_history
    WHERE cod_cliente IS NOT NULL),
telling AS (SELECT * FROM marks QUALIFY count(*) OVER (PARTITION BY text, born, kind) <= 20),
{_connected_components_cte("SELECT x.cod_cliente AS a, y.cod_cliente AS b FROM telling x JOIN telling y USING (text, born, kind)")}
SELECT cod_cliente, coalesce(least_key, cod_cliente) AS group_id, coalesce(size, 1) AS group_size
FROM (SELECT DISTINCT cod_cliente FROM update_history WHERE cod_cliente IS NOT NULL) LEFT JOIN grouped
    ON cod_cliente = node
"""

MERGE_CONFIRMED_DUPLICATES = f"""
WITH RECURSIVE {_connected_components_cte("SELECT cod_cliente_a AS a, cod_cliente_b AS b FROM match_labels WHERE same_person")}
SELECT coalesce(least_key, cod_cliente) AS master_id, coalesce(size, 1) AS merged_keys,
       count(*) OVER (PARTITION BY master_id) AS updates, record_id, {SILVER_VALUES}
FROM update_history LEFT JOIN grouped ON cod_cliente = node WHERE cod_cliente IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY {NEWEST_FIRST}) = 1
"""
