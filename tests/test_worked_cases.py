"""Test the catalog queries on small synthetic datasets against manually calculated results."""

from datetime import date

import pytest

from recordlake.plans.catalog import all_queries
from recordlake.schema import (
    BIRTH_DATE,
    KEY,
    LOAD_DATE,
    PARTITION,
    PHONE,
    RECORD_ID,
    SOURCE_PHONE,
    UPDATE_DATE,
)
from recordlake.sources.dataset import create_small_df
from tests.builders import VALID_PHONE, history, layer, make_raw_records
from tests.compare import collect_sorted_rows

QUERIES = all_queries()
NAME = "nm_cliente"
COUNTRY = "nm_pais_cliente"
CITY = "nm_cidade_cliente"
TYPE = "tp_pessoa"
INCOME = "vl_renda"
OTHER_PHONE = "(21)98888-0000"
NAN = float("nan")


def day(month: int, day_of_month: int = 1) -> date:
    return date(2026, month, day_of_month)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given updates and extra tables, returning sorted rows of the selected columns (default: all)."""

    def run_query(
        query_name: str, updates=(), columns: str = "", **tables
    ) -> list[tuple]:
        for table_name, df in {
            "update_history": history(spark, *updates),
            **tables,
        }.items():
            df.coalesce(1).write.parquet(
                str(tmp_path / query_name / f"{table_name}.parquet")
            )
        return collect_sorted_rows(
            QUERIES[query_name](spark, str(tmp_path / query_name)), *columns.split()
        )

    return run_query


def test_updates_per_customer(ask):
    updates = [
        {},
        {},
        {UPDATE_DATE: None},
        {UPDATE_DATE: date(2099, 1, 1)},
        {KEY: 2, UPDATE_DATE: None},
        {KEY: None},
    ]
    assert ask("updates_per_customer", updates) == [
        (1, 4, 2, day(7), date(2099, 1, 1)),
        (2, 1, 0, None, None),
    ]


def test_average_age(ask):
    updates = [
        {BIRTH_DATE: date(2006, 7, 12)},
        {BIRTH_DATE: day(7, 13)},
        {KEY: 2, BIRTH_DATE: day(7, 12)},
        {KEY: None, BIRTH_DATE: date(1986, 7, 12)},
    ]
    assert ask("average_age", updates) == [
        ("customers", 1, 1, 0.0),
        ("records", 3, 1, 20.0),
    ]


def test_customer_ages(ask):
    updates = [
        {BIRTH_DATE: date(2022, 7, 12)},
        {KEY: 2, BIRTH_DATE: date(2022, 7, 13)},
        {KEY: 3},
        {KEY: 3, BIRTH_DATE: None},
    ]
    actual = ask("customer_ages", updates, f"{KEY} age_years completed_years")
    assert actual == [(1, 4.0, 4), (2, 1460 / 365.25, 3), (3, None, None)]


def test_audit_completeness(spark, ask):
    overrides = [
        {NAME: "\xa0", PARTITION: ""},
        {PHONE: None, SOURCE_PHONE: VALID_PHONE},
        {PARTITION: None, UPDATE_DATE: "x", NAME: None},
    ]
    actual = ask(
        "audit_completeness", audit_records=make_raw_records(spark, *overrides)
    )
    assert len(actual) == 8
    assert [row for row in actual if row[1]] == [
        (PARTITION, 1, 33.3),
        (NAME, 2, 66.7),
        (PHONE, 1, 33.3),
    ]


def test_quality_trend_by_partition(spark, ask):
    raw_df = make_raw_records(
        spark, {}, {PHONE: "1"}, {PARTITION: "", PHONE: "2"}, {PARTITION: "2026-07"}
    )
    actual = ask("quality_trend_by_partition", audit_records=raw_df)
    assert len(actual) == 21
    assert [row for row in actual if row[3]] == [
        ("20260701", "phone", 1, 1, 1.0, 0.5),
        ("20260712", "phone", 2, 1, 0.5, 0.5),
        ("invalid", "partition", 1, 1, 1.0, 0.25),
    ]


def test_quality_failure_patterns(spark, ask):
    overrides = [
        {BIRTH_DATE: "2099-01-01"},
        {NAME: "ana"},
        {NAME: "eva"},
        {KEY: " "},
        {INCOME: "", BIRTH_DATE: "2099-01-01"},
    ]
    assert ask(
        "quality_failure_patterns", audit_records=make_raw_records(spark, *overrides)
    ) == [
        ("", "name", 2, 0.5, 2),
        (KEY, "", 1, 0.25, 4),
        (INCOME, "birth_date,income", 1, 0.25, 5),
    ]


def test_quality_before_after_etl(ask):
    updates = [
        {NAME: "ANA"},
        {SOURCE_PHONE: f" {VALID_PHONE}"},
        {KEY: 2},
        {KEY: 3, SOURCE_PHONE: None},
    ]
    assert ask("quality_before_after_etl", updates) == [
        ("bronze", 4, 3, 4, 3, 1, 1),
        ("silver", 3, 1, 3, 1, 2, 0),
        ("source", 4, 1, 1, 3, 1, 1),
    ]


def test_bronze_remove_resent(ask):
    updates = [
        {INCOME: NAN},
        {INCOME: NAN, LOAD_DATE: day(7, 5)},
        {INCOME: NAN, NAME: "ANA LIMA"},
        {KEY: None},
        {KEY: None},
    ]
    actual = ask(
        "bronze_remove_resent", updates, f"{RECORD_ID} copies first_load last_load"
    )
    assert actual == [
        (1, 2, day(7, 5), day(7, 12)),
        (3, 1, day(7, 12), day(7, 12)),
        (4, 2, day(7, 12), day(7, 12)),
    ]


def test_customers_as_of_date(ask):
    january_update = {UPDATE_DATE: day(1, 10), LOAD_DATE: day(1, 31)}
    updates = [
        january_update,
        {UPDATE_DATE: day(1, 11)},
        january_update | {KEY: 2},
        {KEY: 2, UPDATE_DATE: day(1, 10)},
        {KEY: 2},
        {KEY: 3, UPDATE_DATE: day(1)},
    ]
    actual = ask(
        "customers_as_of_date", updates, f"{KEY} {RECORD_ID} {NAME} corrected_later"
    )
    assert actual == [(1, 1, "ANA LIMA", True), (2, 3, "ANA LIMA", False)]


def test_reverting_to_earlier_state_creates_new_version(ask):
    states = [(4, "Natal"), (1, "Natal"), (2, "Natal"), (3, "Lima"), (3, "Recife")]
    updates = [
        {UPDATE_DATE: day(month), CITY: city, NAME: "ana" if month == 2 else "Ana"}
        for month, city in states
    ]
    assert ask(
        "customer_version_history",
        [*updates, {UPDATE_DATE: None}],
        f"version valid_from valid_to {CITY}",
    ) == [
        (1, day(1), day(3), "Natal"),
        (2, day(3), day(4), "Recife"),
        (3, day(4), None, "Natal"),
    ]


def test_customer_field_changes(ask):
    updates = [
        {UPDATE_DATE: day(7, 4), INCOME: NAN, NAME: "ana lima"},
        {},
        {},
        {UPDATE_DATE: None},
        {KEY: 2},
    ]
    assert ask("customer_field_changes", updates) == [
        (1, 1, 3, 3, f"{NAME},{INCOME}"),
        (3, 1, 2, 0, ""),
    ]


def test_customer_last_good_values(ask):
    dirty_update = {
        NAME: " ",
        SOURCE_PHONE: "1",
        BIRTH_DATE: day(8),
        TYPE: " pj",
        INCOME: -1.0,
    }
    assert ask(
        "customer_last_good_values", [{}, dirty_update, dirty_update | {KEY: 2}]
    ) == [
        (1, "ANA LIMA", VALID_PHONE, date(1980, 5, 17), "PJ", 1500.5, True),
        (2, None, None, None, "PJ", None, False),
    ]


def test_latest_tie_conflicts(ask):
    updates = [
        {},
        {},
        {CITY: None},
        {UPDATE_DATE: day(1), NAME: "old"},
        {KEY: 2},
        {KEY: 2},
    ]
    updates += [
        {KEY: 3, UPDATE_DATE: None},
        {KEY: 3, UPDATE_DATE: None, TYPE: "pf", NAME: "x"},
    ]
    assert ask("latest_tie_conflicts", updates) == [
        (1, day(7), 3, 2, CITY, 3),
        (3, None, 2, 2, f"{NAME},{TYPE}", 8),
    ]


def test_history_consistency(ask):
    updates = [
        {},
        {TYPE: " pf", BIRTH_DATE: None},
        {KEY: 2},
        {KEY: 2, TYPE: "pj", BIRTH_DATE: day(7, 2)},
        {KEY: 3, UPDATE_DATE: day(7, 13)},
    ]
    assert ask("history_consistency", updates) == [(2, 2, 2, 1, 0), (3, 1, 1, 0, 1)]


def test_stale_customers(spark, ask):
    updates = [
        {UPDATE_DATE: date(2025, 7, 12)},
        {KEY: 2, UPDATE_DATE: date(2099, 1, 1)},
        {KEY: 3, UPDATE_DATE: None},
    ]
    silver_df = layer(
        spark,
        {KEY: 2, UPDATE_DATE: date(2025, 7, 11)},
        {KEY: 4, UPDATE_DATE: None},
        {KEY: 5},
    )
    expected = [
        (2, date(2025, 7, 11), 366, True),
        (3, None, None, True),
        (4, None, None, False),
    ]
    assert ask("stale_customers", updates, silver_base=silver_df) == expected


def test_load_change_summary(ask):
    first_load = [{KEY: key, LOAD_DATE: day(7, 5)} for key in (1, 2, 3, None)]
    second_load = [
        {UPDATE_DATE: day(7, 9)},
        {KEY: 2, CITY: "natal"},
        {KEY: 3, UPDATE_DATE: None},
        {KEY: 4},
    ]
    assert ask("load_change_summary", first_load + second_load) == [
        (day(7, 5), 3, 0, 0, 0, 1),
        (day(7, 12), 1, 1, 1, 1, 0),
    ]


def test_late_arriving_updates(ask):
    earlier_load = {LOAD_DATE: day(7, 5)}
    updates = [
        earlier_load,
        earlier_load | {UPDATE_DATE: day(7, 9)},
        earlier_load | {UPDATE_DATE: day(1)},
        {UPDATE_DATE: day(6, 28)},
        {},
        {UPDATE_DATE: None},
    ]
    assert ask("late_arriving_updates", updates) == [
        (4, 1, day(7, 12), day(6, 28), day(7), 3)
    ]


def test_layer_reconciliation(ask):
    updates = [
        {},
        {SOURCE_PHONE: "1"},
        {KEY: 2},
        {KEY: 2, SOURCE_PHONE: None},
        {KEY: None},
        {KEY: None, SOURCE_PHONE: "2"},
    ]
    assert ask("layer_reconciliation", [*updates, {KEY: 3}]) == [
        ("20260712", 7, 4, 2, 1, 2, 2)
    ]


def test_load_timeliness(ask):
    updates = [
        {UPDATE_DATE: day(7, day_of_month)} for day_of_month in (12, 5, 4, 2, 13)
    ] + [{UPDATE_DATE: None}, {LOAD_DATE: day(1)}]
    assert ask("load_timeliness", updates) == [
        (day(1), 0, 0, 1, 0, None, None, None, None),
        (day(7, 12), 4, 1, 1, 2, 7, 10, 10, 10),
    ]


def test_load_volume_anomalies(ask):
    updates = [
        {LOAD_DATE: day(6, day_of_month)}
        for day_of_month, row_count in {7: 6, 8: 3, 28: 1, 29: 4}.items()
        for _ in range(row_count)
    ]
    assert ask("load_volume_anomalies", updates) == [
        (day(6, 1), 6, None, "ok"),
        (day(6, 8), 3, 6.0, "ok"),
        (day(6, 15), 0, 4.5, "missing"),
        (day(6, 22), 1, 3.0, "low"),
        (day(6, 29), 4, 2.0, "high"),
    ]


def test_income_drift_by_load(ask):
    incomes_by_month = {1: [1.0, 2.0, 3.0, 4.0], 2: [NAN, -1.0], 3: [4.0, 400.0]}
    updates = [
        {LOAD_DATE: day(month), INCOME: income}
        for month, incomes in incomes_by_month.items()
        for income in incomes
    ]
    assert ask("income_drift_by_load", updates) == [
        (day(1), 4, 2.0, None, None),
        (day(3), 2, 4.0, day(1), 0.75),
    ]


def test_column_profile(spark, ask):
    raw_df = make_raw_records(
        spark, *({NAME: name} for name in (None, "", "\t", " 😀", "b", "b", "B", "B"))
    )
    profiles = {row[0]: row[1:] for row in ask("column_profile", audit_records=raw_df)}
    assert len(profiles) == 13
    assert profiles[NAME] == (1, 2, 1, 5, 0, 2, "B", 2)
    assert profiles[SOURCE_PHONE] == (8, 0, 0, 0, None, None, None, None)


def test_phone_format_profile(ask):
    updates = [
        {},
        {},
        {KEY: None, SOURCE_PHONE: OTHER_PHONE},
        {SOURCE_PHONE: " x１2"},
        {SOURCE_PHONE: None},
    ]
    assert ask("phone_format_profile", updates) == [
        (" a１9", 1, 1, 0.25, False),
        ("(99)99999-9999", 3, 1, 0.75, True),
    ]


def test_phone_repair(ask):
    phones = [
        VALID_PHONE,
        None,
        "+55 11 91234 5678",
        "55912345678 ",
        "+56 11 91234 5678",
        "1234-5678",
    ]
    actual = ask(
        "phone_repair",
        [{SOURCE_PHONE: phone} for phone in phones],
        f"{RECORD_ID} repaired_phone",
    )
    assert actual == [(3, VALID_PHONE), (4, "(55)91234-5678"), (5, None), (6, None)]


def test_income_outliers(ask):
    incomes = [
        69.0,
        70.0,
        100.0,
        100.0,
        100.0,
        100.0,
        110.0,
        110.0,
        110.0,
        140.0,
        141.0,
        float("inf"),
    ]
    updates = [
        {KEY: key, INCOME: income, TYPE: "pf" if key else "PF"}
        for key, income in enumerate(incomes)
    ]
    actual = ask("income_outliers", [*updates, {KEY: 99, INCOME: 1e9, COUNTRY: None}])
    assert actual == [
        (0, "BRASIL", "PF", 69.0, 100.0, 110.0),
        (10, "BRASIL", "PF", 141.0, 100.0, 110.0),
    ]


def test_city_spelling_variants(ask):
    cities = ["São Luís", "São Luís", " sao  luis", "lima", "Lima", " ", None]
    assert ask("city_spelling_variants", [{CITY: city} for city in cities]) == [
        (" sao  luis", "São Luís", 1, 3),
        ("Lima", "Lima", 1, 2),
        ("São Luís", "São Luís", 2, 3),
        ("lima", "Lima", 1, 2),
    ]


def test_gold_customer_profile(ask):
    latest_update = {
        NAME: " ana ",
        COUNTRY: "",
        TYPE: "x",
        SOURCE_PHONE: "1",
        INCOME: NAN,
        UPDATE_DATE: day(7, 2),
    }
    updates = [
        latest_update,
        {LOAD_DATE: day(7, 5)},
        {},
        {SOURCE_PHONE: OTHER_PHONE},
        {KEY: 2, UPDATE_DATE: None},
    ]
    assert ask("gold_customer_profile", updates) == [
        (1, "ANA", None, None, None, 46, None, 4, 2, 2, day(7, 2)),
        (2, "ANA LIMA", "BRASIL", "PF", VALID_PHONE, 46, 1500.5, 1, 1, 1, None),
    ]


def test_gold_segment_summary(ask):
    updates = [
        {BIRTH_DATE: date(2022, 7, 12)},
        {KEY: 2, TYPE: None, BIRTH_DATE: None, INCOME: 499.5, SOURCE_PHONE: "1"},
    ]
    assert ask("gold_segment_summary", updates) == [
        ("both", "BRASIL", "PF", 1, 4.0, 1500.5, 1),
        ("both", "BRASIL", "UNKNOWN", 1, None, 499.5, 0),
        ("country", "BRASIL", "ALL", 2, 4.0, 1000.0, 1),
        ("person_type", "ALL", "PF", 1, 4.0, 1500.5, 1),
        ("person_type", "ALL", "UNKNOWN", 1, None, 499.5, 0),
        ("total", "ALL", "ALL", 2, 4.0, 1000.0, 1),
    ]


def test_gold_age_bands(ask):
    updates = [
        {},
        {KEY: 2, BIRTH_DATE: date(1986, 7, 12), TYPE: "pj", INCOME: 9.0},
        {KEY: 3, BIRTH_DATE: date(1986, 7, 13), INCOME: None},
    ]
    actual = ask("gold_age_bands", [*updates, {KEY: 4, BIRTH_DATE: day(8), TYPE: "?"}])
    assert actual == [
        (-1, 1, 0, 0, 0.25, 1500.5),
        (30, 1, 1, 0, 0.25, None),
        (40, 2, 1, 1, 0.5, 9.0),
    ]


def test_gold_monthly_activity(ask):
    updates = [
        {KEY: key, UPDATE_DATE: day(month, 20)}
        for key, month in [(1, 1), (1, 1), (1, 2), (2, 2), (1, 4), (3, 7)]
    ]
    assert ask("gold_monthly_activity", updates) == [
        (day(1), 2, 1, 1, 0, 1),
        (day(2), 2, 2, 1, 1, 2),
        (day(4), 1, 1, 0, 0, 2),
    ]


def test_top_updated_by_country(ask):
    updates = [{KEY: key} for key in (1, 1, 2, 3, 4, 5, 6, 7)] + [
        {KEY: 7, COUNTRY: " "}
    ]
    assert ask(
        "top_updated_by_country", updates, f"country position {KEY} qtd_atualizacoes"
    ) == [
        ("BRASIL", 1, 1, 2),
        *(("BRASIL", position, 8 - position, 1) for position in range(2, 6)),
        ("UNKNOWN", 1, 7, 2),
    ]


def test_pii_is_masked_unless_matching_grant_allows_access(spark, ask):
    grants = [
        ("eva", None, False),
        ("eva", " peru", True),
        ("eva", "PERU", False),
        ("Eva", "Brasil", None),
        ("rui", "Chile", True),
    ]
    grants_df = create_small_df(
        spark,
        [(grant_id, *grant) for grant_id, grant in enumerate(grants)],
        f"grant_id long, user_name string, {COUNTRY} string, see_personal boolean",
    )
    updates = [
        {COUNTRY: "Chile"},
        {},
        {KEY: 2, COUNTRY: "Peru "},
        {KEY: 3, COUNTRY: None},
    ]
    masked_pii = (None,) * 4
    assert ask("governed_customer_view", updates, access_grants=grants_df) == [
        ("Eva", 1, True, "Brasil", "PF", *masked_pii),
        ("eva", 1, True, "Brasil", "PF", *masked_pii),
        (
            "eva",
            2,
            False,
            "Peru ",
            "PF",
            "Ana Lima",
            VALID_PHONE,
            date(1980, 5, 17),
            1500.5,
        ),
        ("eva", 3, True, None, "PF", *masked_pii),
    ]


def test_duplicate_customer_pairs(ask):
    names = ["Ana Lima", " ANA  LIMA", "Ána Lim", "Eva Lim"]
    updates = [{KEY: key, NAME: name} for key, name in enumerate(names)] + [
        {KEY: 8, BIRTH_DATE: day(1)},
        {KEY: 9, BIRTH_DATE: None},
    ]
    actual = ask("duplicate_customer_pairs", updates, f"{KEY}_a {KEY}_b name_distance")
    assert actual == [(0, 1, 0), (0, 2, 2), (1, 2, 2), (2, 3, 2)]


def test_match_key_links_twenty_customers_but_not_twenty_one(ask):
    updates = [
        {
            KEY: key,
            NAME: f"n{key}",
            SOURCE_PHONE: VALID_PHONE if key < 20 else OTHER_PHONE,
        }
        for key in range(41)
    ]
    updates += [{KEY: 0, NAME: "n0"}, {KEY: 40, NAME: " N19", SOURCE_PHONE: None}]
    expected = [
        (key, 0, 21) if key < 20 or key == 40 else (key, key, 1) for key in range(41)
    ]
    assert ask("linked_customer_groups", updates) == expected


def test_merge_confirmed_duplicates(spark, ask):
    labels = [(1, 5, 1, True), (2, 1, 7, True), (3, 5, 7, False), (4, 7, 9, None)]
    labels_df = create_small_df(
        spark, labels, f"pair_id long, {KEY}_a long, {KEY}_b long, same_person boolean"
    )
    updates = [{KEY: 5, UPDATE_DATE: day(7, 2)}, {KEY: 7}, {KEY: 7}, {KEY: 9}]
    actual = ask(
        "merge_confirmed_duplicates",
        updates,
        f"master_id merged_keys updates {RECORD_ID}",
        match_labels=labels_df,
    )
    assert actual == [(1, 3, 3, 1), (9, 1, 1, 4)]
