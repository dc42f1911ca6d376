"""Generate small input tables that cover the edge cases their schemas allow.

All symbols, users, payloads and corrupt lines are synthetic. One hot key holds about a third of
each table, timestamps include ties and boundary values, and every kind of invalid value occurs.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schemas import INPUT_TABLES

SECOND = 1_000_000
HOUR = 3600 * SECOND
# 2024-03-09T00:00:00Z, the day before daylight saving time starts in North America.
START_MICROS = 1_709_942_400 * SECOND

SYMBOLS = ["HOT-USD"] * 3 + ["hot-usd", "HOT-USD ", "", "a/b=c%2F", "ÅØ-€", "😀-USD"]
BAD_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
NUMBER_LITERALS = [
    *(
        "1.5",
        '"2.25"',
        '" 3 "',
        '"+4."',
        '".5"',
        '"6e-2"',
        "7E2",
        '"-1"',
        "0",
        '"0.0"',
        '"1e-999"',
    ),
    *(
        '"1e999"',
        '"NaN"',
        '"inf"',
        '"1_000"',
        '"1d"',
        '"0x1p3"',
        '"٣"',
        '"5\\n"',
        '""',
        '"."',
    ),
    *(
        "true",
        "null",
        "[1]",
        "{}",
        "12345678901234567890123456789012345678901234567890",
    ),
]
TIME_LITERALS = [
    '"2024-03-09T01:02:03Z"',
    '"2024-03-09t01:02:03.123456789z"',
    '"1969-12-31T23:59:59.9999999Z"',
    '"2024-03-10T02:30:00.5-08:00"',
    '"2024-02-29T23:59:59+05:30"',
    '"2024-03-09T01:02:03-00:30"',
    '"2023-02-29T00:00:00Z"',
    '"2024-03-09T24:00:00Z"',
    '"2024-03-09T01:02:03"',
    '"2024-03-09"',
    '"2024-03-09 01:02:03Z"',
    '"2024-03-09T01:02:03Z\\n"',
    '"2024"',
    '""',
    "1709942400",
    "null",
    '"9999-12-31T23:59:59Z"',
    '"1500-01-01T00:00:00Z"',
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"price":"1',
    "{'price':1}",
    '{"price":1}{"price":2}',
]
MALFORMED_BODIES += [
    "[]",
    " [ ] ",
    "null",
    "false",
    "0",
    '"text"',
    '[{"price":"1"}]',
    '{"Price":"1"}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, empty if not in `tables`. Times are in microseconds."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name]) for column, type_name in columns
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    runs = _random_runs(random)
    tables = {
        "ticker_responses": _random_poll_responses(random, _random_ticker_body),
        "spot_responses": _random_poll_responses(random, _random_spot_body),
        "tick_history": _ticks(random),
        "tick_lines": _random_file_lines(random, _random_tick_line),
        "backfill_runs": runs,
        "candle_responses": _random_page_responses(random, runs),
        "candle_history": _random_candles(random),
        "candle_lines": _random_file_lines(random, _random_candle_line),
        "feed_trades": _random_deliveries(random),
        "api_requests": _random_requests(random),
    }
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _random_value(random: Random, invalid_rate: float = 0.1) -> float | None:
    if random.random() < invalid_rate:
        return random.choice(BAD_VALUES)
    return random.choice(
        [10.0, 10.0, 10.5, 9.25, 110.0, round(random.uniform(8, 12), 3)]
    )


def _random_json_object(random: Random, **choices: list[str]) -> str:
    pairs = (f'"{key}": {random.choice(literals)}' for key, literals in choices.items())
    return "{" + ", ".join(pair for pair in pairs if random.random() < 0.92) + "}"


def _random_ticker_body(random: Random) -> str:
    numeric_fields = dict.fromkeys(("bid", "ask", "volume"), NUMBER_LITERALS)
    prices = NUMBER_LITERALS + NUMBER_LITERALS[:7] * 4
    return _random_json_object(
        random,
        price=prices,
        time=TIME_LITERALS,
        value=['{"price": 9}'],
        **numeric_fields,
    )


def _random_spot_body(random: Random) -> str:
    currencies = ['"AAA"', '"usd "', '"Ø"', '""', "7", "null", '["A"]']
    amounts = NUMBER_LITERALS + NUMBER_LITERALS[:7] * 4
    data = _random_json_object(
        random, amount=amounts, base=currencies, currency=currencies
    )
    return _random_json_object(
        random, data=[data] * 9 + ["null", '"1"', f"[{data}]", json.dumps(data)]
    )


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    return rows + random.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 60


def _random_attempts(random: Random, make_body) -> list[tuple]:
    attempts = random.choice(
        [[1], [1], [1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [2, 3], [0, 1]]
    )
    return [
        (
            attempt,
            random.choice([200] * 12 + [None, 204, 429, 500]),
            make_body() if random.random() < 0.9 else random.choice(MALFORMED_BODIES),
        )
        for attempt in attempts
    ]


def _random_poll_responses(random: Random, make_body) -> list[tuple]:
    rows = []
    for request_id in range(-5, 400):
        symbol = random.choice(SYMBOLS)
        start = START_MICROS + random.randrange(100) * HOUR // 2
        for attempt, status, body in _random_attempts(
            random, lambda: make_body(random)
        ):
            fetched_at = start + random.choice([-1, 0, attempt * SECOND])
            rows.append((request_id, symbol, attempt, status, body, fetched_at))
    return _with_duplicates(random, rows)


def _ticks(random: Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        timestamp = (
            START_MICROS
            + random.randrange(150) * HOUR // 2
            + random.choice([0, 0, 0, 1, -1])
        )
        fetched_at = timestamp + random.choice([0, 0, -SECOND, 1, 5_250_000, 7 * HOUR])
        price = _random_value(random)
        quotes = (_random_value(random, 0.3) for _ in range(3))
        rows.append(
            (timestamp, fetched_at, random.choice(SYMBOLS), price or 0.0, *quotes)
        )
    rows.append((-HOUR // 2, -1, "OLD-USD", 1.0, None, None, None))
    rows.append((START_MICROS, START_MICROS, "UNPRICED-USD", math.nan, 1.0, 1.0, 1.0))
    return _with_duplicates(random, rows)


def _random_tick_line(random: Random) -> str:
    numeric_fields = dict.fromkeys(("bid", "ask", "volume_24h"), NUMBER_LITERALS)
    return _random_json_object(
        random,
        timestamp=TIME_LITERALS,
        fetched_at=TIME_LITERALS,
        symbol=[*map(json.dumps, SYMBOLS), "null"],
        price=NUMBER_LITERALS + NUMBER_LITERALS[:7] * 4,
        **numeric_fields,
    )


def _random_candle_line(random: Random) -> str:
    numeric_fields = dict.fromkeys(
        ("open", "high", "low", "close", "volume"), NUMBER_LITERALS
    )
    symbols = [*map(json.dumps, SYMBOLS), "null", "5", "true"]
    return _random_json_object(
        random, time=TIME_LITERALS, symbol=symbols, **numeric_fields
    )


def _random_file_lines(random: Random, make_line) -> list[tuple]:
    rows = []
    for file_id, line_count in enumerate([200, 150, 1, 40]):
        for line_no in range(1, line_count + 1):
            line = make_line(random)
            truncated = line[: random.randrange(len(line))]
            corrupt_lines = [
                "",
                " \t\r",
                "12.5",
                truncated,
                truncated + line,
                line + line,
                f"[{line}]",
                " ",
            ]
            variants = [
                line + "\r",
                " " + line,
                line.replace(", ", ",\r", 1),
                *[line] * 20,
            ]
            rows.append((file_id, line_no, random.choice(variants + corrupt_lines)))
    return rows


def _random_runs(random: Random) -> list[tuple]:
    return [
        (
            run_id,
            random.choice([*SYMBOLS, "NEW-USD"]),
            START_MICROS
            + random.choice([20, 20, 30]) * HOUR
            + random.choice([0, 0, -1, 1234567]),
            random.choice([None, -1, 0, 1, 12, 13, 25, 26, 40]),
        )
        for run_id in random.sample(range(-10, 1000), 40)
    ]


def _random_page_body(random: Random) -> str:
    elements = []
    for _ in range(random.choice([0, 1, 8, 8, 20, 20, 20, 20, 20])):
        epoch = START_MICROS // SECOND + random.randrange(10, 32) * 3600
        edge_case_epochs = [
            f'"{epoch}"',
            f"{epoch}.0",
            f"{epoch}.5",
            f"{epoch}000",
            "-1",
            "0",
            "null",
        ]
        fields = [
            random.choice(
                [str(epoch)] * 30 + edge_case_epochs + ["253402300799", "253402300800"]
            )
        ]
        fields += random.choices(["10", '"10.0"'] * 150 + NUMBER_LITERALS, k=5)
        well_formed = f"[{', '.join(fields)}]"
        malformed = [
            "null",
            "{}",
            "7",
            "[]",
            json.dumps(well_formed),
            well_formed[:-1] + ", 1]",
            f"[{well_formed}]",
        ]
        elements.append(random.choice([well_formed] * 60 + malformed))
    return f"\n[{','.join(elements)}] "


def _random_page_responses(random: Random, runs: list[tuple]) -> list[tuple]:
    rows = [
        (run_id, page, *attempt, START_MICROS)
        for run_id in [run[0] for run in runs] + [5000]
        for page in range(-1, 5)
        if random.random() < 0.93
        for attempt in _random_attempts(random, lambda: _random_page_body(random))
    ]
    return _with_duplicates(random, rows)


def _random_candles(random: Random) -> list[tuple]:
    rows = []
    for symbol in sorted(set(SYMBOLS)):
        time = START_MICROS - random.randrange(30) * HOUR
        for _ in range(SYMBOLS.count(symbol) * 90):
            offset = random.choice([0] * 20 + [1, HOUR // 2])
            rows.append(
                (
                    time + offset,
                    symbol,
                    *(_random_value(random, 0.03) for _ in range(5)),
                )
            )
            is_early = time < START_MICROS + 70 * HOUR
            time += (
                random.choice(
                    [1, 1, 1, 2] if is_early else [1, 1, 2, 40, 150, 301, 900]
                )
                * HOUR
            )
    rows += [
        (START_MICROS + hour * HOUR, "FLAT-USD", 0.1, 0.1, 0.1, 0.1, 0.0)
        for hour in range(40)
    ]
    rows += [
        (hour * HOUR, "OLD-USD", 1.0, 2.0, 0.5, 1.5 + hour / 99, 3.0)
        for hour in (-70, -1, 2)
    ]
    rows += [
        (START_MICROS, "ONCE-USD", 1.0, 1.0, 1.0, 1.0, 1.0),
        (START_MICROS, "VOID-USD", *[None] * 5),
    ]
    return rows


def _random_deliveries(random: Random) -> list[tuple]:
    rows = []
    for symbol in sorted(set(SYMBOLS)):
        seq = random.choice([-70, 0, 65_500, 2**62])
        ts = START_MICROS
        for _ in range(SYMBOLS.count(symbol) * 110):
            seq += random.choice([1] * 15 + [2, 3, 64, 200])
            ts += random.choice([0, 0, 1, 20 * SECOND, 60 * SECOND, 60 * SECOND + 1])
            if random.random() < 0.1:
                ts += random.choice([1, 3, 24]) * HOUR - ts % HOUR
            event_time = ts + random.choice([0] * 20 + [-HOUR, 90 * SECOND])
            delays = [
                0,
                5,
                5,
                5,
                -SECOND,
                599 * SECOND,
                600 * SECOND,
                4200 * SECOND,
                -3 * HOUR,
            ]
            received_at = event_time + random.choice(delays)
            price = _random_value(random)
            size = _random_value(random, 0.3)
            rows.append((symbol, seq, event_time, price, size, received_at))
            if random.random() < 0.15:
                redelivered_at = received_at + random.choice([1, 100 * HOUR])
                versions = [
                    (event_time, price),
                    (redelivered_at, price),
                    (event_time, _random_value(random)),
                ]
                redelivery = random.choice(versions)
                rows.append(
                    (
                        symbol,
                        seq,
                        *redelivery,
                        random.choice([size, size, None]),
                        redelivered_at,
                    )
                )
    return _with_duplicates(random, rows)


def _random_requests(random: Random) -> list[tuple]:
    users = ["hot"] * 4 + [None, None, "", "Hot", "hot ", "é", "é"]
    rows, now = [], -40
    for i in range(1500):
        now += random.choice([0, 0, 0, 0, 0, 1, 1]) + (
            9 if random.random() < 0.005 else 0
        )
        timestamp = now - random.choice([0] * 15 + [1, 30])
        rows.append((2**60 + i * 3, random.choice(users), timestamp))
    return rows
