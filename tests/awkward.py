"""Small snapshots packed with edge cases: ties, nulls, hot keys, extreme values and day boundaries.

All rows, including the deliberately malformed lines, are synthetic test data.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tests.rows import create_arrow_table, make_transaction

# The first and third dates are daylight saving time transitions in New York.
STAGED_DAYS = [
    "2021-03-14",
    "2022-10-31",
    "2022-11-06",
    "2022-11-30",
    "2022-12-30",
    "2022-12-31",
]
NEW_DAYS = ["2022-12-30", "2022-12-31", "2023-01-01", "2023-01-10"]
SECONDS = [
    0,
    0,
    1,
    60,
    61,
    1800,
    1801,
    3600,
    3601,
    9000,
    12600,
    43200,
    82800,
    86399,
    86399,
]
MICROSECONDS = [0, 0, 0, 1, 250_000, 499_999, 500_000, 999_000]
STATUSES = (
    ["queued"] * 4
    + ["done"] * 7
    + ["in_progress", "blocked", "chargeback", "DONE", "done "]
)
TYPES = ["sbp_incoming"] * 6 + ["transfer_outgoing"] * 3 + ["authorisation", None]
COUNTRIES = [
    "Aa",
    " aA ",
    "a,b",
    'say "x"',
    '"',
    "back\\",
    "null",
    "é",
    "é",
    " ",
    None,
]
SOURCE_COUNTRIES = ["", "x" * 31, "🌐" * 30, "two\nlines", "cr\r\n", "\r", "#note"]
AMOUNTS = [100] * 12 + [-250, -250, 335, 335, 0, None]
CODES = [410, 420, 430, 440, 450]
RATES = ["0.015", "0.5", "1.25", "1.25", "99.999", "0", "-1", None]
SOURCE_RATES = ["0.0005", "-0.0005", "1.2504", "99.9994", "99.9995", "100"]
LINE_SCHEMA = pa.schema(
    [("file_name", "string"), ("line_no", "int64"), ("line_text", "string")]
)


def write_snapshots(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all eight snapshots; those not in ``tables`` are empty."""
    for spec in (TRANSACTIONS, CURRENCIES):
        schemas = {
            "src": spec.source_schema,
            "batch": spec.batch_schema,
            "stg": spec.schema,
        }
        for layer, schema in schemas.items():
            name = f"{layer}_{spec.name}"
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                output_dir / f"{name}.parquet",
            )
        name = f"landing_{spec.name}"
        landing_table = pa.Table.from_pylist(tables.get(name, []), LINE_SCHEMA)
        pq.write_table(landing_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_snapshots(output_dir: Path, seed: int) -> str:
    random = Random(seed)
    tables = {}
    for spec, generate_row, num_rows in (
        (TRANSACTIONS, _generate_transaction, 900),
        (CURRENCIES, _generate_rate, 70),
    ):
        generated_rows = [generate_row(random, STAGED_DAYS) for _ in range(num_rows)]
        staged_rows = list(
            {
                tuple(row[name] for name in spec.key): row for row in generated_rows
            }.values()
        )
        tables[f"stg_{spec.name}"] = staged_rows
        recent_rows = [
            row
            for row in staged_rows
            if row[spec.time_column] >= datetime(2022, 11, 30)
        ]
        for layer, convert_rows in (
            ("src", _to_source_rows),
            ("batch", _to_batch_rows),
            ("landing", _to_csv_lines),
        ):
            rows = [generate_row(random, NEW_DAYS) for _ in range(num_rows // 4)]
            rows += random.sample(recent_rows, len(recent_rows) // 3)
            tables[f"{layer}_{spec.name}"] = convert_rows(
                random, spec, _add_duplicates(random, spec, rows)
            )
    # Include one clean day in the batch so that it can be appended.
    clean_row = {**_generate_transaction(random, ["2023-01-20"]), "load_id": -5}
    tables["batch_transactions"].append(clean_row)
    # Repeat the same transfer at intervals below, at and above one minute.
    times = ["10:00:00", "10:00:00", "10:01:00", "10:02:01", "10:02:02", "10:02:02"]
    tables["stg_transactions"] += [
        make_transaction(f"re{i}", f"2022-12-30 {time}") for i, time in enumerate(times)
    ]
    return write_snapshots(output_dir, tables)


def _generate_timestamp(random: Random, days: list[str]) -> datetime:
    return datetime.fromisoformat(random.choice(days)) + timedelta(
        seconds=random.choice(SECONDS)
    )


def _generate_transaction(random: Random, days: list[str]) -> dict:
    timestamp = _generate_timestamp(random, days)
    # Limit values that fail mart validation to November, so that other days pass.
    is_invalid = timestamp.month == 11 and random.random() < 0.15
    return {
        "operation_id": (
            "hot" if random.random() < 0.3 else f"op{random.randrange(220)}"
        ),
        "account_number_from": random.choice([1] * 12 + [*range(2, 14), 0, -1, None]),
        "account_number_to": random.choice([2] * 12 + [*range(1, 14), 0, None]),
        "currency_code": (
            None
            if is_invalid and timestamp.day == 6
            else random.choice([420, 420, 430, 440])
        ),
        "country": random.choice(COUNTRIES),
        "status": random.choice(STATUSES),
        "transaction_type": random.choice(TYPES),
        "amount": random.choice([2**63 - 1, -(2**63)] if is_invalid else AMOUNTS),
        "transaction_dt": timestamp,
    }


def _generate_rate(random: Random, days: list[str]) -> dict:
    timestamp = _generate_timestamp(random, days)
    rate = random.choice(RATES)
    return {
        "date_update": (
            timestamp
            if timestamp.month == 11
            else timestamp.replace(hour=0, minute=0, second=0)
        ),
        "currency_code": random.choice(CODES),
        "currency_code_with": random.choice([*CODES, 420]),
        "currency_code_div": rate and Decimal(rate),
    }


def _add_duplicates(random: Random, spec: TableSpec, rows: list[dict]) -> list[dict]:
    """Add exact duplicates, a heavily duplicated row, conflicting duplicates and null-key copies."""
    value_column = spec.value_columns[-1]
    nullable_keys = [name for name in spec.key if name != "operation_id"]
    sample_size = len(rows) // 8
    rows = [{**row, value_column: 7} if random.random() < 0.1 else row for row in rows]
    rows += random.sample(rows, sample_size) + [rows[0]] * sample_size
    rows += [
        {**row, value_column: random.choice([None, 9])}
        for row in random.sample(rows, sample_size)
    ]
    rows += [
        {**row, random.choice(nullable_keys): None}
        for row in random.sample(rows, sample_size)
    ]
    random.shuffle(rows)
    return rows


def _to_batch_rows(random: Random, spec: TableSpec, rows: list[dict]) -> list[dict]:
    load_ids = random.sample(range(10**12), len(rows))
    return [
        {**row, "load_id": load_id} for row, load_id in zip(rows, load_ids, strict=True)
    ]


def _to_source_rows(random: Random, spec: TableSpec, rows: list[dict]) -> list[dict]:
    if spec is TRANSACTIONS:
        overrides = [{"country": text} for text in SOURCE_COUNTRIES]
        overrides += [
            {"operation_id": text} for text in (None, "", "o" * 60, "o" * 61, "#1")
        ]
        overrides += [
            {"status": ""},
            {"status": "s" * 31},
            {"transaction_type": "t" * 31},
        ]
        overrides += [{"transaction_dt": datetime(1969, 12, 31, 23, 59, 59)}]
    else:
        overrides = [{"currency_code_div": Decimal(rate)} for rate in SOURCE_RATES]
    rows = [dict(row) for row in rows] + [
        {**random.choice(rows), **override} for override in overrides * 2
    ]
    for row in rows:
        if row[spec.time_column] and (spec is TRANSACTIONS or random.random() < 0.1):
            row[spec.time_column] += timedelta(microseconds=random.choice(MICROSECONDS))
    return rows


def _to_csv_lines(random: Random, spec: TableSpec, rows: list[dict]) -> list[dict]:
    corruptions = [
        lambda line: "",
        lambda line: " ",
        lambda line: ",".join(spec.columns),
        lambda line: line[: len(line) // 2],
        lambda line: line + ",extra",
        lambda line: line + " ",
        lambda line: '"' + line,
        lambda line: line.replace(",", ";"),
        lambda line: line.replace(",420,", ",420.0,"),
        lambda line: line.replace(",420,", ',"+0420",'),
        lambda line: line.replace(",420,", ",2147483648,"),
        lambda line: line.replace(",420,", ',"",'),
        lambda line: line.replace("-12-3", "-02-3"),
    ]
    lines = []
    for line_no, row in enumerate(_to_source_rows(random, spec, rows), start=1):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row[name] for name in spec.columns)
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        file_name = f"{spec.name} {random.choice(NEW_DAYS)}{random.choice(['_0', '+1', '%2'])}.csv"
        line_text = random.choice(corruptions)(line) if random.random() < 0.25 else line
        lines.append(
            {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        )
    return lines
