"""Tests for CSV extracts and landing file ingestion. Malformed lines are synthetic test data."""

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.functions.records import parse_lines
from tallyhouse.jobs.files import ingest_inbox, load_files
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS
from tallyhouse.scratch import path_exists
from tallyhouse.session import create_small_df
from tallyhouse.sources.landing import Inbox, LandingFolder
from tests.rows import (
    list_partition_files,
    create_df,
    write_landing_files,
    line,
    listed,
    rate,
    transactions,
    make_transaction,
)

HEADER = ",".join(TRANSACTIONS.columns)

# Characters that CSV parsers often treat specially.
SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\\",
    " ",
    "#",
    "a",
    "\t",
    "\x00",
    "\x85",
    "\ufeff",
    "\uffff",
]


def generate_all_strings(characters: list[str]) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(characters, repeat=length)
    ]


def test_extract_round_trip_preserves_rows(spark, extracts):
    values = [
        " padded ",
        "a,b",
        '"',
        'say "x"',
        "back\\",
        "\\n",
        "two\nlines",
        "\r",
        "\r\n",
        "null",
    ]
    values += ["NA", "#note", "\t", "\x00", "\ufeff", "é", "🌐", "x" * 5000, None]
    rows = [
        make_transaction(
            value, "2022-10-01 23:59:59.999999", country=value, amount=None
        )
        for value in values
    ]
    source_df = create_df(rows * 2, TRANSACTIONS.source_schema)
    days = extracts.write(TRANSACTIONS, source_df)
    assert listed(extracts.read(TRANSACTIONS, days).drop("day")) == listed(source_df)


def test_extract_round_trip_preserves_special_character_combinations(spark, extracts):
    values = generate_all_strings([*SPECIAL_CHARACTERS, "\r", "\n"])
    source_df = transactions(
        *[make_transaction(value, "2022-10-01", country=value) for value in values]
    )
    days = extracts.write(TRANSACTIONS, source_df)
    assert (
        listed(source_df.exceptAll(extracts.read(TRANSACTIONS, days).drop("day"))) == []
    )


def test_parse_lines_preserves_special_characters_in_quoted_and_unquoted_fields(spark):
    expected_by_field = {
        '"' + text.replace('"', '""') + '"': text
        for text in generate_all_strings(SPECIAL_CHARACTERS)
    }
    expected_by_field |= {
        text: text for text in generate_all_strings(SPECIAL_CHARACTERS[2:])
    }
    records = [
        {"text": expected_by_field[field], "line_text": line(field, country=field)}
        for field in expected_by_field
    ]
    parsed_df = parse_lines(
        create_small_df(spark, records, "text string, line_text string"), TRANSACTIONS
    )
    match_condition = "operation_id <=> text AND country <=> text AND amount <=> 100"
    assert (
        listed(
            parsed_df.where(f"NOT ({match_condition})"),
            "text",
            "operation_id",
            "country",
        )
        == []
    )


def test_extract_writes_header_and_overwrites_only_affected_partitions(spark, extracts):
    initial_rows = [
        rate("2022-10-01", 430, "0.000001"),
        rate("2022-10-02", 430, "1"),
        rate(None, 1, "1"),
    ]
    days = extracts.write(CURRENCIES, create_df(initial_rows, CURRENCIES.source_schema))
    extracts.write(
        CURRENCIES, create_df([rate("2022-10-02", 430, "2")], CURRENCIES.source_schema)
    )

    assert days == [date(2022, 10, 1), date(2022, 10, 2)]
    assert listed(extracts.read(CURRENCIES, days), "currency_code_div") == [
        Decimal("0.000001"),
        2,
    ]
    (part_file,) = Path(extracts.root, "currencies", "day=2022-10-01").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "date_update,currency_code,currency_code_with,currency_code_div",
        "2022-10-01 00:00:00.000000,430,420,0.000001",
    ]


def test_strict_parsing_flags_malformed_lines(spark, tmp_path):
    valid_cases = {
        line(country='"a,""b"""'): ('a,"b"', 100),
        line(country=" \\ "): (" \\ ", 100),
        line(country='""', amount=""): (None, None),
        line(country="y" * 200_000, amount='"+007"'): ("y" * 200_000, 7),
        line(country="null", amount="-9223372036854775808"): ("null", -(2**63)),
    }
    malformed_lines = [
        line(amount=text) for text in ("12.0", " 1", "1e3", "n/a", "١", str(2**63))
    ]
    malformed_lines += [line(country=text) for text in ('a"b', '"a"b', '"a', "a,b")]
    invalid_timestamps = [
        "2022-02-30 10:00:00",
        "2022-10-01",
        "2022-10-01T10:00:00",
        "2022-10-01 24:00:00",
    ]
    invalid_timestamps += [
        "2022-10-01 10:00:60",
        "2022-10-01 10:00:00.",
        "2022-10-01 10:00:00.1234567",
    ]
    malformed_lines += [line(time=timestamp) for timestamp in invalid_timestamps] + [
        " ",
        line() + ",",
        line().replace(",", ";"),
    ]
    path = write_landing_files(
        tmp_path, {"one.csv": [HEADER, *valid_cases, "", HEADER, *malformed_lines]}
    )

    parsed_df = LandingFolder(spark, TRANSACTIONS, path).read()

    assert set(listed(parsed_df.where("bad_line IS NULL"), "country", "amount")) == set(
        valid_cases.values()
    )
    assert listed(parsed_df.where("operation_id IS NULL"), "bad_line") == sorted(
        malformed_lines
    )


def test_landing_rates_are_rounded_half_away_from_zero_before_range_check(
    spark, tmp_path
):
    values = [
        "0.0005",
        "-0.0005",
        "99.9994",
        "1." + "0" * 50 + "1",
        "99.9995",
        ".5",
        "1.",
    ]
    path = write_landing_files(
        tmp_path,
        {"one.csv": [f"2022-10-01 00:00:00,430,420,{value}" for value in values]},
    )
    parsed_rates = listed(
        LandingFolder(spark, CURRENCIES, path).read(), "currency_code_div"
    )
    assert list(map(str, parsed_rates)) == ["None"] * 3 + [
        "-0.001",
        "0.001",
        "1.000",
        "99.999",
    ]


def test_deliver_preserves_file_names_and_lines(spark, tmp_path):
    file_names = ["007", "a b+c.csv", "50%.csv", "%41.csv", "x=y:z.csv", "_hidden.csv"]
    records = [
        {"file_name": name, "line_no": 1, "line_text": f"\ufeff{name}"}
        for name in file_names
    ]
    landing = LandingFolder(spark, TRANSACTIONS, str(tmp_path), in_parts=True)
    landing.deliver(
        create_small_df(
            spark, records, "file_name string, line_no long, line_text string"
        )
    )
    actual = listed(landing.read(), "file_name", "bad_line")
    assert actual == [(name, f"\ufeff{name}") for name in sorted(file_names)]


def test_daily_load_filters_files_by_date_in_name(warehouse, tmp_path):
    staging = warehouse.transactions
    files = {f"transactions_2022-10-0{day}_000.csv": [line(str(day))] for day in (1, 2)}
    landing = LandingFolder(
        warehouse.spark, TRANSACTIONS, write_landing_files(tmp_path / "landing", files)
    )
    assert load_files(staging, landing, day=date(2022, 10, 3)) == ([], 0)
    load_files(staging, landing, day=date(2022, 10, 2))
    assert listed(staging.read(), "operation_id") == ["2"]


def test_load_files_upserts_from_latest_file_and_is_idempotent(warehouse, tmp_path):
    staging = warehouse.transactions
    staging.append(
        transactions(
            make_transaction("old", "2022-09-01"),
            make_transaction("a", "2022-10-01 10:00:00", amount=1),
        )
    )
    partition_files_before = list_partition_files(staging, "2022-09-01")
    files = {
        "day 1+.csv": [
            HEADER,
            line("a", "2"),
            line("b", "2"),
            line("b", "2"),
            "cut off",
        ],
        "day 2%.csv": [
            HEADER,
            line("a", "3"),
            line("b", "3"),
            line("b", "4"),
            line(""),
        ],
    }
    landing = LandingFolder(
        warehouse.spark, TRANSACTIONS, write_landing_files(tmp_path / "landing", files)
    )

    for _ in range(2):
        load_files(staging, landing)
        assert listed(staging.read(), "operation_id", "amount", "file_name") == [
            ("a", 3, "day 2%.csv"),
            ("b", 2, "day 1+.csv"),
            ("old", 100, None),
        ]
        assert listed(staging.quarantine.read(), "file_name", "reason", "bad_line") == [
            ("day 1+.csv", "malformed_line", "cut off"),
            ("day 2%.csv", "key_conflict", None),
            ("day 2%.csv", "key_conflict", None),
            ("day 2%.csv", "null_operation_id", None),
        ]
    assert listed(staging.loads.read(), "rows_before", "rows_after") == [(2, 3), (3, 3)]
    assert list_partition_files(staging, "2022-09-01") == partition_files_before


def test_reloading_older_day_preserves_newer_rows_and_other_days_rejects(
    warehouse, tmp_path
):
    staging = warehouse.transactions
    files = {
        f"2022-10-0{day}.csv": [line("a", str(day)), f"cut off {day}"] for day in (1, 2)
    }
    landing = LandingFolder(
        warehouse.spark, TRANSACTIONS, write_landing_files(tmp_path / "landing", files)
    )
    for day in (1, 2, 1):
        load_files(staging, landing, day=date(2022, 10, day))
    assert listed(staging.read(), "amount") == [2]
    assert listed(staging.quarantine.read(), "bad_line") == ["cut off 1", "cut off 2"]

    write_landing_files(tmp_path / "landing", {"2022-10-01.csv": [line("mended")]})
    load_files(staging, landing, day=date(2022, 10, 1))
    assert listed(staging.quarantine.read(), "bad_line") == ["cut off 2"]


def test_missing_landing_folder_loads_no_rows(warehouse, tmp_path):
    landing = LandingFolder(warehouse.spark, TRANSACTIONS, str(tmp_path / "absent"))
    assert landing.read().columns == ["file_name", *TRANSACTIONS.columns, "bad_line"]
    assert load_files(warehouse.transactions, landing) == ([], 0)


def test_inbox_files_are_removed_only_after_successful_ingestion(
    spark, warehouse, monkeypatch
):
    staging = warehouse.transactions
    inbox = Inbox(spark, TRANSACTIONS)

    def deliver_file(file_name: str, *lines: str) -> None:
        rows = [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines)
        ]
        inbox.deliver(
            create_small_df(
                spark, rows, "file_name string, line_no long, line_text string"
            )
        )

    def raise_disk_full(*_) -> None:
        raise OSError("disk full")

    ingest_inbox(staging, inbox)
    deliver_file("2.csv", line("a", "20"), "cut off")
    deliver_file("empty.csv", HEADER)
    delivery_paths = [delivery.path for delivery in inbox.waiting().deliveries]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(staging, "set_aside_by_file", raise_disk_full)
        ingest_inbox(staging, inbox)
    assert inbox.waiting().file_names() == ["2.csv", "empty.csv"]
    ingest_inbox(staging, inbox)
    assert not any(path_exists(spark, path) for path in delivery_paths)
    for _ in range(2):
        deliver_file("1.csv", line("a", "10"), line("b", "1"), line(""))
        ingest_inbox(staging, inbox)

    assert listed(staging.drains.read().drop("table_name", "recorded_at")) == [
        (1, 0, 0, 0, 0, 0, 0, 0, 0),
        (2, 2, 0, 1, 0, 0, 1, 20, 1),
        (3, 1, 1, 0, 1, 0, 2, 21, 2),
        (4, 1, 0, 1, 1, 0, 2, 21, 2),
    ]


def create_inbox(spark, files: dict[str | None, list[str | None]]) -> Inbox:
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    inbox = Inbox(spark, TRANSACTIONS)
    inbox.deliver(
        create_small_df(spark, rows, "file_name string, line_no long, line_text string")
    )
    return inbox


def test_ingest_inbox_does_not_rescan_previously_aggregated_partitions(
    spark, warehouse
):
    staging = warehouse.transactions
    staging.append(transactions(make_transaction("old", "2022-09-01")))
    ingest_inbox(staging, create_inbox(spark, {}))
    # Corrupt the existing partition so that any attempt to read it fails.
    for path in staging.read().inputFiles():
        Path(urlparse(path).path).write_text("not Parquet")
    ingest_inbox(
        staging, create_inbox(spark, {"1.csv": [line("a", "20"), line("b", "")]})
    )
    assert listed(staging.drains.read(), "rows_after", "value_sum") == [
        (1, 100),
        (3, 120),
    ]


def test_ingest_inbox_scans_files_once_and_finds_rejects_in_one_pass(
    spark, warehouse, plans_run
):
    ingest_inbox(
        warehouse.transactions,
        create_inbox(spark, {"1.csv": [line(), line(""), "cut off"]}),
    )
    (rejects_plan,) = [plan for plan in plans_run if "malformed_line" in plan]
    assert sum("Scan text" in plan for plan in plans_run) == 1
    assert "Union" not in rejects_plan


def test_ingest_inbox_quarantines_every_rejected_duplicate_with_its_reason(
    spark, warehouse, as_if_large
):
    staging = warehouse.transactions
    lines = [line(), line("b", "1"), line("b", ""), "," * 8, "cut off", "", None] * 5
    ingest_inbox(staging, create_inbox(spark, {"1.csv": lines}))
    group_columns = "reason", "file_name", "operation_id", "bad_line"
    assert listed(staging.quarantine.read().groupBy(*group_columns).count()) == [
        ("key_conflict", "1.csv", "b", None, 10),
        ("malformed_line", "1.csv", None, "cut off", 5),
        ("null_operation_id", "1.csv", None, None, 5),
    ]
    assert listed(staging.drains.read(), "keys_inserted", "quarantined") == [(1, 20)]


def test_pending_file_names_match_file_name_column(spark):
    file_names = [
        "a b+c.csv",
        "50%.csv",
        "%41.csv",
        "x=y/z.csv",
        "_a",
        "#?[*].csv",
        "é\x85.csv",
        None,
    ]
    pending = create_inbox(spark, {name: [""] for name in file_names}).waiting()
    assert pending.file_names() == listed(pending.deliveries[0].lines(), "file_name")
    assert len(pending.file_names()) == len(file_names)


def test_landing_folder_lists_plain_files_by_name(spark, tmp_path):
    files = {"day 1+.csv": [line()], "day 2%.csv": [HEADER]}
    landing = LandingFolder(
        spark, TRANSACTIONS, write_landing_files(tmp_path / "landing", files)
    )
    assert landing.file_names() == set(files)
