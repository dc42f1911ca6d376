"""DuckDB expressions shared by the SQL modules."""

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
OHLCV = ", ".join(OHLCV_COLUMNS)
IS_COMPLETE_CANDLE = " AND ".join(f"isfinite({name})" for name in OHLCV_COLUMNS)
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_valid_price(expr: str) -> str:
    """Return a SQL predicate that checks whether a value is finite and positive."""
    return f"coalesce(isfinite({expr}) AND {expr} > 0, false)"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = finite_or_null(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an RFC 3339 string, truncated to microseconds, or null if invalid."""
    hour_minute = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\dT{hour_minute}:[0-5]\d(\.\d+)?(Z|[+-]{hour_minute})"
    truncated = rf"regexp_replace(upper({expr}), '(\.\d{{6}})\d+', '\1')"
    return (
        f"CASE WHEN regexp_full_match(upper({expr}), '{pattern}') "
        f"THEN try_cast({truncated} AS TIMESTAMPTZ) END"
    )


def parse_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, or null if invalid."""
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def extract_json_number(expr: str, path: str) -> str:
    """Return SQL that extracts the number at a JSON path, or null if missing or invalid."""
    return number(f"{expr}->>'${path}'")


def from_micros(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a timestamp."""
    return f"make_timestamptz(({micros})::BIGINT)"


def floor_time(expr: str, micros: int | str = HOUR_MICROS) -> str:
    """Return SQL that floors a timestamp to a UTC interval of `micros` microseconds."""
    return from_micros(
        f"epoch_us({expr}) - (epoch_us({expr}) % {micros} + {micros}) % {micros}"
    )


def utc_date(expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({expr}))::DATE"


FINITE_OHLCV = ", ".join(f"{finite_or_null(name)} AS {name}" for name in OHLCV_COLUMNS)
FINITE_QUOTES = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in ("bid", "ask", "volume_24h")
)
