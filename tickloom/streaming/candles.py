"""Streaming feature computation and scoring for incoming candles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numbers import all_finite, is_valid_price
from tickloom.jobs.training import ModelStore
from tickloom.operators.features import LOOKBACK, feature_table, get_latest_rows
from tickloom.schemas import CANDLE_FEATURES, CANDLE_KEY, CANDLE_VALUE_COLUMNS, CANDLES
from tickloom.sources.scratch import cached
from tickloom.sources.stores import AppendLog
from tickloom.streaming.job import StreamJob
from tickloom.streaming.state import MicroBatchState


class RecentClosesState:
    """Stores each symbol's latest closes as the lookback window for the next micro-batch.

    Features are computed by the batch operator, so results and skew handling match the batch job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._closes = MicroBatchState(
            spark, path, "symbol string, time timestamp, close double"
        )

    def begin_with(self, history_df: DataFrame) -> None:
        """Initialize the state from historical candles, unless it already exists."""
        if self._closes.last_tag() is None:
            self._closes.replace(
                get_latest_rows(history_df.filter(is_valid_price("close")), LOOKBACK),
                "past",
            )

    def extend(
        self, candles: DataFrame, emit: Callable[[DataFrame, str], object], tag: str
    ) -> None:
        """Compute a micro-batch's features, pass them to `emit`, then update the stored closes."""
        # The state is written last, so its tag marks the batch as fully committed.
        if self._closes.last_tag() == tag or candles.isEmpty():
            return
        new_df = candles.filter(is_valid_price("close")).select(
            *CANDLE_KEY, "close", "volume"
        )
        lookback_df = self._closes.read()
        closes_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            lookback_df, allowMissingColumns=True
        )
        with cached(closes_df):
            emit(feature_table(closes_df, keep=["is_new"]).filter("is_new"), tag)
            self._closes.replace(get_latest_rows(closes_df, LOOKBACK), tag)


class CandleFeaturesJob(StreamJob):
    """Appends return, moving average and volatility for each candle as it arrives."""

    input_schema = CANDLES
    arrival_order = "time"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._recent = RecentClosesState(spark, f"{output}/recent")
        self._features = AppendLog(spark, f"{output}/features", CANDLE_FEATURES)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._by_batch(stream, self._extend)

    def result(self) -> DataFrame:
        return self._features.read()

    def _extend(self, candles: DataFrame, tag: str) -> None:
        self._recent.extend(candles, self._features.append, tag)


class CandleScoringJob(StreamJob):
    """Appends the latest saved model's probability of a price increase for each complete candle.

    `since` filters out earlier candles, such as those in the model's training data.
    """

    input_schema = CANDLES

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models_path: str,
        since: Column | None = None,
    ):
        super().__init__(spark, output)
        self._models = ModelStore(spark, models_path)
        self._since = since

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        model = self._models.newest()
        candles = stream.filter(
            all_finite(CANDLE_VALUE_COLUMNS) & F.lit(not model.is_blank)
        )
        if self._since is not None:
            candles = candles.filter(F.col("time") >= self._since)
        scores = model.score(candles).select(*CANDLE_KEY, "close", "prob_up")
        return self._to_files(scores, "scores")

    def result(self) -> DataFrame:
        return self._from_files(
            "scores", "symbol string, time timestamp, close double, prob_up double"
        )
