"""Column names and schemas for customer data, from the source files to the Silver layer."""

from collections.abc import Mapping

KEY = "cod_cliente"
UPDATE_DATE = "dt_atualizacao"
BIRTH_DATE = "dt_nascimento_cliente"
SOURCE_PHONE = "telefone_cliente"
PHONE = "num_telefone_cliente"
PARTITION = "anomesdia"
LOAD_DATE = "dt_carga"
RECORD_ID = "record_id"

# Source file columns and their types, in file order.
SOURCE_TYPES = {
    "cod_cliente": "bigint",
    "nm_cliente": "string",
    "nm_pais_cliente": "string",
    "nm_cidade_cliente": "string",
    "nm_rua_cliente": "string",
    "num_casa_cliente": "int",
    "telefone_cliente": "string",
    "dt_nascimento_cliente": "date",
    "dt_atualizacao": "date",
    "tp_pessoa": "string",
    "vl_renda": "double",
}

# Valid tp_pessoa codes: individual (PF) and legal entity (PJ).
PERSON_TYPES = ("PF", "PJ")


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def _to_lake_names(names: list[str]) -> list[str]:
    return [PHONE if name == SOURCE_PHONE else name for name in names]


SOURCE_COLUMNS = list(SOURCE_TYPES)
# Customer attributes, excluding the key and the update date.
SOURCE_ATTRIBUTES = [name for name in SOURCE_COLUMNS if name not in (KEY, UPDATE_DATE)]
# Fields of an untyped record, which may use either the source schema or the lake schema.
TEXT_FIELDS = [*SOURCE_COLUMNS, PHONE, PARTITION]

CUSTOMER_COLUMNS = _to_lake_names(SOURCE_COLUMNS)
CUSTOMER_TYPES = dict(zip(CUSTOMER_COLUMNS, SOURCE_TYPES.values()))
ATTRIBUTES = _to_lake_names(SOURCE_ATTRIBUTES)
LAYER_TYPES = {**CUSTOMER_TYPES, PARTITION: "string"}
LAYER_COLUMNS = list(LAYER_TYPES)
# Bronze also stores a stable ID for each record.
BRONZE_TYPES = {RECORD_ID: "bigint", **LAYER_TYPES}

_ROW_IMAGE_TYPES = {
    name: data_type for name, data_type in SOURCE_TYPES.items() if name != KEY
}

SOURCE_SCHEMA = to_ddl(SOURCE_TYPES)
LAYER_SCHEMA = to_ddl(LAYER_TYPES)
BRONZE_SCHEMA = to_ddl(BRONZE_TYPES)
HISTORY_SCHEMA = to_ddl({RECORD_ID: "bigint", **SOURCE_TYPES, LOAD_DATE: "date"})
TEXT_RECORD_SCHEMA = to_ddl(
    {RECORD_ID: "bigint", **dict.fromkeys(TEXT_FIELDS, "string")}
)
CHANGE_SCHEMA = to_ddl(
    {
        "log_pos": "bigint",
        "op": "string",
        "commit_ts": "timestamp",
        "captured_ts": "timestamp",
        KEY: "bigint",
        "row_image": f"struct<{to_ddl(_ROW_IMAGE_TYPES)}>",
    }
)
