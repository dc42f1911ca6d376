"""Schemas of the tables that the library reads and writes. All timestamps are in UTC."""

PRICE_COLUMNS = ("open", "high", "low", "close")
CANDLE_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
CANDLE_KEY = ("symbol", "time")
MESSAGE_KEY = ("symbol", "seq")
MESSAGE_PAYLOAD_COLUMNS = ("ts", "price", "size")
QUOTE_COLUMNS = ("bid", "ask", "volume_24h")
TICK_COLUMNS = ("timestamp", "fetched_at", "symbol", "price", *QUOTE_COLUMNS)

_OHLCV_FIELDS = "open double, high double, low double, close double, volume double"

# One row per HTTP attempt. A null status indicates a transport error.
POLL_RESPONSES = "request_id bigint, symbol string, attempt int, status int, body string, fetched_at timestamp"
PAGE_RESPONSES = "run_id bigint, page int, attempt int, status int, body string, fetched_at timestamp"

TICKS = (
    "timestamp timestamp, fetched_at timestamp, symbol string, "
    "price double, bid double, ask double, volume_24h double"
)
COMPACT_TICKS = f"{TICKS}, copies bigint, day date"
SPOT_PRICES = "timestamp timestamp, symbol string, price double"
FAILED_POLLS = "symbol string, request_id bigint, started_at timestamp, reason string"
POLL_FAILURES = (
    "symbol string, request_id bigint, attempt int, fetched_at timestamp, "
    "reason string, poll_lost boolean"
)

BACKFILL_RUNS = "run_id bigint, symbol string, as_of timestamp, days_back int"
CANDLES = f"time timestamp, symbol string, {_OHLCV_FIELDS}"
RUN_CANDLES = f"run_id bigint, symbol string, time timestamp, {_OHLCV_FIELDS}"
STORED_CANDLES = f"symbol string, time timestamp, {_OHLCV_FIELDS}, run_id bigint"

CANDLE_FEATURES = (
    "symbol string, time timestamp, close double, "
    "return_1 double, average_24 double, volatility_24 double"
)
FEATURE_TABLE = (
    "symbol string, time timestamp, close double, volume double, "
    "return_1 double, average_24 double, volatility_24 double, target_up int"
)
STUDY_RESULTS = (
    "symbol string, time timestamp, actual_direction int, split string, prob_up double"
)

QUARANTINED_RECORDS = "source string, reason string, record string"
ARCHIVED_LINES = "file_id bigint, line_no bigint, line string"
FEED_DELIVERIES = "symbol string, seq bigint, ts timestamp, price double, size double, received_at timestamp"
API_REQUESTS = "request_id bigint, user_id string, timestamp bigint"

INPUT_TABLES = {
    "ticker_responses": POLL_RESPONSES,
    "spot_responses": POLL_RESPONSES,
    "tick_history": TICKS,
    "tick_lines": ARCHIVED_LINES,
    "backfill_runs": BACKFILL_RUNS,
    "candle_responses": PAGE_RESPONSES,
    "candle_history": CANDLES,
    "candle_lines": ARCHIVED_LINES,
    "feed_trades": FEED_DELIVERIES,
    "api_requests": API_REQUESTS,
}
