"""DuckDB SQL fragments shared by the ``sql`` modules."""

from recordlake.functions.text import WHITE_SPACE
from recordlake.schema import SOURCE_ATTRIBUTES
from recordlake.sources.dataset import RUN_DATE

TODAY = f"DATE '{RUN_DATE}'"
TODAY_PARTITION = f"'{RUN_DATE:%Y%m%d}'"
NEWEST_FIRST = "dt_atualizacao DESC NULLS LAST, record_id DESC"
SOURCE_ATTRIBUTES_SQL = ", ".join(SOURCE_ATTRIBUTES)

_WHITESPACE_PATTERN = (
    "[" + "".join(f"\\x{{{ord(character):x}}}" for character in WHITE_SPACE) + "]"
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    return f"regexp_replace({strip(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def upper(text: str) -> str:
    """Uppercase the text, expanding sharp s first because DuckDB would map it to a capital sharp s."""
    return f"upper(replace({text}, 'ß', 'ss'))"


def normalize_code(text: str) -> str:
    """Trim and uppercase the text; blank values become null."""
    return f"nullif({upper(strip(text))}, '')"


def normalize_for_matching(text: str) -> str:
    """Collapse whitespace and uppercase the text; blank values become null."""
    return f"nullif({upper(collapse_whitespace(text))}, '')"


def is_phone(text: str) -> str:
    """Check whether the text matches the phone number format; false for null."""
    return rf"coalesce(regexp_full_match({text}, '\([0-9]{{2}}\)[0-9]{{5}}-[0-9]{{4}}'), false)"


def format_partition(date_expr: str) -> str:
    """Format a date as a ``yyyyMMdd`` partition value."""
    return f"strftime({date_expr}, '%Y%m%d')"


def count_where(condition: str) -> str:
    """Count the rows that match the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def concat_names_where(conditions: dict[str, str]) -> str:
    """Build a comma-separated list of the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


COUNTRY = f"coalesce({normalize_code('nm_pais_cliente')}, 'UNKNOWN')"
PERSON_TYPE = f"CASE WHEN {normalize_code('tp_pessoa')} IN ('PF', 'PJ') THEN {normalize_code('tp_pessoa')} END"
INCOME = "CASE WHEN isfinite(vl_renda) AND vl_renda >= 0 THEN vl_renda END"
VALID_PHONE = f"CASE WHEN {is_phone('telefone_cliente')} THEN telefone_cliente END"
AGE = f"CASE WHEN dt_nascimento_cliente <= {TODAY} THEN ({TODAY} - dt_nascimento_cliente) / 365.25::DOUBLE END"
COMPLETED_YEARS = f"""
    CASE WHEN dt_nascimento_cliente <= {TODAY}
         THEN (({RUN_DATE:%Y%m%d} - {format_partition('dt_nascimento_cliente')}::INT) // 10000)::INT END"""

# The ten non-key customer columns, as stored in Bronze and Silver.
BRONZE_VALUES = f"""
    {upper('nm_cliente')} AS nm_cliente, nm_pais_cliente, nm_cidade_cliente, nm_rua_cliente, num_casa_cliente,
    telefone_cliente AS num_telefone_cliente, dt_nascimento_cliente, dt_atualizacao, tp_pessoa, vl_renda"""
SILVER_VALUES = BRONZE_VALUES.replace("telefone_cliente AS", f"{VALID_PHONE} AS")

CURRENT_ROWS = f"""(
    SELECT * FROM update_history WHERE cod_cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY {NEWEST_FIRST}) = 1)"""

CURRENT_SILVER = """(
    SELECT * FROM silver_base WHERE cod_cliente IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cod_cliente
        ORDER BY dt_atualizacao DESC, anomesdia DESC, nm_cliente DESC, nm_pais_cliente DESC, nm_cidade_cliente DESC,
                 nm_rua_cliente DESC, num_casa_cliente DESC, num_telefone_cliente DESC, dt_nascimento_cliente DESC,
                 tp_pessoa DESC, vl_renda DESC) = 1)"""

VALID_EVENTS = """(
    SELECT DISTINCT ON (log_pos) log_pos, op, commit_ts, cod_cliente, unnest(row_image) FROM cdc_events
    WHERE cod_cliente IS NOT NULL AND (op = 'D' OR (op IN ('I', 'U') AND row_image IS NOT NULL)))"""

LATEST_VALID_EVENTS = f"""(
    SELECT * FROM {VALID_EVENTS} QUALIFY row_number() OVER (PARTITION BY cod_cliente ORDER BY log_pos DESC) = 1)"""


def to_utc(timestamp_expr: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"
