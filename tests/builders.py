"""Builders for small test inputs. All people and numbers are fictional."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordlake.schema import (
    CHANGE_SCHEMA,
    HISTORY_SCHEMA,
    LAYER_SCHEMA,
    SOURCE_COLUMNS,
    TEXT_RECORD_SCHEMA,
)
from recordlake.sources.dataset import create_small_df

TODAY = date(2026, 7, 12)
NOON = datetime(2026, 7, 1, 12, tzinfo=timezone.utc)
VALID_PHONE = "(11)91234-5678"
HEADER = ",".join(SOURCE_COLUMNS)

CUSTOMER = {
    "cod_cliente": 1,
    "nm_cliente": "Ana Lima",
    "nm_pais_cliente": "Brasil",
    "nm_cidade_cliente": "Natal",
    "nm_rua_cliente": "Rua A",
    "num_casa_cliente": 10,
    "telefone_cliente": VALID_PHONE,
    "dt_nascimento_cliente": date(1980, 5, 17),
    "dt_atualizacao": date(2026, 7, 1),
    "tp_pessoa": "PF",
    "vl_renda": 1500.5,
}


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, ([row.get(name) for name in columns] for row in rows), schema
    )


def history(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a history DataFrame with one update per dict of overrides to the default customer."""
    rows = [
        CUSTOMER | {"record_id": record_id, "dt_carga": TODAY} | override
        for record_id, override in enumerate(overrides, 1)
    ]
    return make_df(spark, HISTORY_SCHEMA, rows)


def layer(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a Bronze or Silver DataFrame with one row per dict of overrides to the default customer."""
    defaults = CUSTOMER | {
        "nm_cliente": "ANA LIMA",
        "num_telefone_cliente": VALID_PHONE,
        "anomesdia": "20260705",
    }
    return make_df(spark, LAYER_SCHEMA, [defaults | override for override in overrides])


def make_raw_records(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build untyped records by applying each dict of overrides to a record that passes the audit."""
    defaults = {name: str(value) for name, value in CUSTOMER.items()}
    defaults |= {
        "nm_cliente": "ANA LIMA",
        "telefone_cliente": None,
        "num_telefone_cliente": VALID_PHONE,
        "anomesdia": "20260712",
    }
    rows = [
        defaults | {"record_id": record_id} | override
        for record_id, override in enumerate(overrides, 1)
    ]
    return make_df(spark, TEXT_RECORD_SCHEMA, rows)


def make_event(
    log_pos: int,
    op: str | None,
    key: int | None,
    offset_minutes: float = 0,
    delay_hours: float = 0,
    **overrides,
) -> dict:
    commit_ts = NOON + timedelta(minutes=offset_minutes)
    return {
        "log_pos": log_pos,
        "op": op,
        "commit_ts": commit_ts,
        "captured_ts": commit_ts + timedelta(hours=delay_hours),
        "cod_cliente": key,
        "row_image": None if op == "D" else CUSTOMER | overrides,
    }


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, CHANGE_SCHEMA, list(rows))


def line(**overrides) -> str:
    return ",".join(str(value) for value in (CUSTOMER | overrides).values())


def write_csv(path: Path, *lines: str, header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in (header, *lines)), encoding="utf-8")
    return str(path)


def read_data_files(directory: str) -> dict[str, bytes]:
    """Return the contents of every Parquet file under a local directory, keyed by relative path."""
    root = Path(directory.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*.parquet")
    }


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total number of bytes a local Spark session has read from files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )
