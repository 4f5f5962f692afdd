"""Generate small versions of the tables filled with edge cases. All values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.schema import CUSTOMER_COLUMNS, SOURCE_COLUMNS
from recordlake.sources.dataset import TABLE_SCHEMAS

HOT_KEY = 1
KEYS = [None, 0, -7, 2**63 - 1, *range(2, 45)]
LOAD_DATES = [
    date(2025, 12, 28),
    date(2026, 1, 4),
    date(2026, 1, 5),
    date(2026, 1, 31),
    date(2026, 3, 1),
    date(2026, 7, 12),
]

VALUES_BY_COLUMN = {
    "nm_cliente": [
        None,
        "",
        "\t\xa0",
        "Ana Souza",
        "ANA SOUZA",
        " ana  souza　",
        "Ana Sousa",
        "Ána Souza",
        "Straße",
        'Rui "Zé", Lima',
        "123",
        "Jo",
        "J",
        "𝒜na Souza",
        "Ζωή Λίμα",
    ],
    "nm_pais_cliente": [
        None,
        "",
        " ",
        "Brasil",
        "Brasil",
        " BRASIL\xa0",
        "Peru",
        "all",
        "Unknown",
    ],
    "nm_cidade_cliente": [
        None,
        " ",
        "São Luís",
        "SAO  LUIS",
        "São Luís",
        " são luís",
        "Lima",
        "Lima",
        "서울",
    ],
    "nm_rua_cliente": [None, "", "Rua A", "Rua A, fundos", "Rua\nB"],
    "num_casa_cliente": [None, 1, 1, -3, 2**31 - 1],
    "telefone_cliente": [
        None,
        "",
        "(00)00000-0000",
        "(00)00000-0000",
        "(11)91111-1111\n",
        " (11)91111-1111",
        "+55 11 91111-1111",
        "5511911111",
        "(１１)９１１１１-１１１１",
        "sem telefone",
    ],
    "dt_nascimento_cliente": [
        None,
        date(1900, 1, 1),
        date(1900, 1, 1),
        date(2000, 2, 29),
        date(1986, 7, 12),
        date(1986, 7, 13),
        date(2026, 7, 12),
        date(2026, 7, 13),
        date(1, 1, 1),
        date(9999, 12, 31),
    ],
    "dt_atualizacao": [
        None,
        date(2024, 2, 29),
        date(2025, 7, 11),
        date(2025, 7, 12),
        date(2025, 12, 27),
        date(2026, 1, 4),
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2026, 7, 12),
    ],
    "tp_pessoa": [None, "", "PF", "PF", "PJ", " pj\t", "XX"],
    "vl_renda": [
        None,
        float("nan"),
        float("inf"),
        -1.0,
        0.0,
        1000.0,
        1000.0,
        1100.5,
        1200.25,
        1e9,
    ],
}

# Deliberately corrupted text for the untyped tables.
DATE_TEXTS = [
    "2024-05-10",
    "2024-05-10",
    "20240510",
    "2024-W19-5",
    "2024W195",
    "2024-W19",
    "2024W19",
    "2020-W53-7",
    "2024-W53-1",
    "2024-W00",
    "2024-0510",
    "2024-W195",
    "2023-02-29",
    "0000-01-01",
    "0001-W01",
    "9999-W52-6",
    "2099-01-01",
    "10/05/2024",
    "2024-05-10T01:02:03",
    "sem data",
]
INCOME_TEXTS = [
    "10",
    "1500.50",
    "-0.0",
    ".5",
    "5.",
    "+8",
    "4E2",
    "-1",
    "1,5",
    "R$ 3",
    "1e",
    ".",
]
AUDIT_INCOME_TEXTS = [
    *INCOME_TEXTS,
    "2_500",
    "2__5",
    "_1",
    "1_.5",
    "inf",
    "-Infinity",
    "nan",
    "7d",
    "0x1p4",
]


def write_table(output_dir: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
    )


def write_empty_tables(output_dir: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    chance = random.Random(seed)
    builders = {
        "update_history": history,
        "silver_base": silver,
        "audit_records": audit_records,
        "cdc_events": events,
        "landing_lines": landing_lines,
        "match_labels": labels,
        "access_grants": grants,
        "export_lines": landing_lines,
        "desk_updates": desk_updates,
    }
    for table_name, build_rows in builders.items():
        rows = build_rows(chance)
        chance.shuffle(rows)
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def customer(chance: random.Random) -> dict:
    row = {column: chance.choice(values) for column, values in VALUES_BY_COLUMN.items()}
    row["cod_cliente"] = HOT_KEY if chance.random() < 1 / 3 else chance.choice(KEYS)
    if chance.random() < 0.4:
        row["telefone_cliente"] = f"(11)90000-{chance.randrange(400):04}"
    if chance.random() < 0.02:
        row["dt_atualizacao"] = date(2099, 1, 1)
    return row


def add_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    return rows + [dict(row) for row in chance.choices(rows, k=len(rows) // 5)]


def history(chance: random.Random) -> list[dict]:
    rows = add_duplicates(chance, [customer(chance) for _ in range(250)])
    rows += [customer(chance) | {"cod_cliente": key} for key in range(100, 200)]
    record_ids = chance.sample(range(-500, 5000), len(rows))
    return [
        row | {"record_id": record_id, "dt_carga": chance.choice(LOAD_DATES)}
        for row, record_id in zip(rows, record_ids)
    ]


def desk_updates(chance: random.Random) -> list[dict]:
    rows = add_duplicates(chance, [customer(chance) for _ in range(60)])
    return [
        row | {"record_id": index, "is_wrong": chance.choice([True, False, None])}
        for index, row in enumerate(rows)
    ]


def silver(chance: random.Random) -> list[dict]:
    rows = [customer(chance) for _ in range(80)] + [
        customer(chance) | {"cod_cliente": key} for key in range(190, 210)
    ]
    partitions = ["20250427", "20250504", "20250511", "2025-07", "007", ""]
    silver_rows = [
        dict(zip(CUSTOMER_COLUMNS, (row[column] for column in SOURCE_COLUMNS)))
        for row in rows
    ]
    return add_duplicates(
        chance, [row | {"anomesdia": chance.choice(partitions)} for row in silver_rows]
    )


def audit_records(chance: random.Random) -> list[dict]:
    dirty_values = {
        "cod_cliente": ["1", "01", " 1", "C-42", "c-42"],
        "nm_cliente": VALUES_BY_COLUMN["nm_cliente"],
        "telefone_cliente": [*VALUES_BY_COLUMN["telefone_cliente"], "(11)91111-1111"],
        "num_telefone_cliente": VALUES_BY_COLUMN["telefone_cliente"],
        "dt_nascimento_cliente": DATE_TEXTS,
        "dt_atualizacao": DATE_TEXTS,
        "tp_pessoa": VALUES_BY_COLUMN["tp_pessoa"],
        "vl_renda": AUDIT_INCOME_TEXTS,
        "anomesdia": ["99999999", "2026-07", "260712", "20260705"],
    }
    valid_record = dict(
        zip(
            dirty_values,
            [
                "7",
                "ANA",
                None,
                "(11)91111-1111",
                "1980-01-01",
                "2026-01-02",
                "PF",
                "10",
                "20260712",
            ],
        )
    )

    def sample_value(column: str) -> str | None:
        text = (
            valid_record[column]
            if chance.random() < 0.8
            else chance.choice([*dirty_values[column], None, "", "  "])
        )
        return f"\xa0{text}\t" if text and chance.random() < 0.05 else text

    rows = add_duplicates(
        chance,
        [{column: sample_value(column) for column in dirty_values} for _ in range(700)],
    )
    return [row | {"record_id": 3 * index - 40} for index, row in enumerate(rows)]


def events(chance: random.Random) -> list[dict]:
    start_ts = datetime(2026, 6, 13, 23, tzinfo=timezone.utc)
    capture_delays = [timedelta(seconds=1.5)] * 6 + [
        timedelta(hours=hours) for hours in (-30, 3, 24, 24.001, 70)
    ]
    rows = []
    for log_pos in chance.sample(range(-20, 2000), 260):
        row = customer(chance)
        commit_ts = start_ts + timedelta(
            days=chance.choice([0, 0, 1, 4, 9]), seconds=chance.randrange(40) * 200
        )
        rows.append(
            {
                "log_pos": log_pos,
                "op": chance.choice(["I", "U", "U", "U", "U", "D", "D", "u", None]),
                "commit_ts": commit_ts,
                "captured_ts": commit_ts + chance.choice(capture_delays),
                "cod_cliente": row.pop("cod_cliente"),
                "row_image": row if chance.random() < 0.85 else None,
            }
        )
    return add_duplicates(chance, rows)


def landing_lines(chance: random.Random) -> list[dict]:
    new_format_header = [*CUSTOMER_COLUMNS, "anomesdia"]
    headers = {
        "b.csv": SOURCE_COLUMNS,
        "a 1+%.csv": new_format_header,
        "a.csv": SOURCE_COLUMNS[::-1],
        "B.csv": SOURCE_COLUMNS,
    }
    rows = []
    for file_name, header in headers.items():
        lines = ["", ",".join(header)]
        if file_name != "B.csv":
            lines += [_line(chance, header) for _ in range(90)]
        rows += [{"file_name": file_name, "line": line} for line in lines]
    return [row | {"line_id": 7 * index} for index, row in enumerate(rows)]


def _line(chance: random.Random, header: list[str]) -> str:
    row = customer(chance) | {"vl_renda": chance.choice(INCOME_TEXTS)}
    if chance.random() < 0.2:
        row |= {
            "cod_cliente": chance.choice(["0042", "C-42", "+5", "9" * 20]),
            "dt_atualizacao": chance.choice(DATE_TEXTS),
        }
    fields = [
        "" if row[column] is None else str(row[column]).replace("\n", " ")
        for column in SOURCE_COLUMNS
    ]
    fields = [*fields, chance.choice(["", "20260712"]), "extra"][
        : chance.choice([len(header)] * 8 + [2, 9, 13])
    ]
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=chance.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL]),
    ).writerow(fields)
    return chance.choice([buffer.getvalue()] * 20 + ["", ",".join(header)])


def labels(chance: random.Random) -> list[dict]:
    keys = [*(key for key in KEYS if key is not None), HOT_KEY, -99, 999]
    pairs = [
        (
            chance.choice(keys),
            chance.choice(keys),
            chance.choice([True, False, False, None]),
        )
        for _ in range(70)
    ]
    chain_keys = chance.sample(range(100, 200), 25)
    pairs += [
        (key_a, key_b, True) for key_a, key_b in zip(chain_keys, chain_keys[1:])
    ] + [(5, 5, True), pairs[0]]
    return [
        {
            "pair_id": index,
            "cod_cliente_a": key_a,
            "cod_cliente_b": key_b,
            "same_person": is_match,
        }
        for index, (key_a, key_b, is_match) in enumerate(pairs)
    ]


def grants(_: random.Random) -> list[dict]:
    rows = [
        ("ana", None, False),
        ("ana", " brasil", True),
        ("Ana", "Peru", None),
        ("rui", "PERU", False),
        ("rui", "Peru", True),
        ("rui", "", True),
        ("eva", None, True),
        ("eva", None, None),
        ("ivo", "*", True),
    ]
    return [
        {
            "grant_id": index,
            "user_name": user,
            "nm_pais_cliente": country,
            "see_personal": can_view_pii,
        }
        for index, (user, country, can_view_pii) in enumerate(rows)
    ]
