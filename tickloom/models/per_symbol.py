"""Train and score one random forest direction classifier per symbol.

MLlib fits one model at a time, so thousands of symbols would need thousands of jobs. Instead, each
symbol's forest is trained in a single task on at most `max_train_rows` training rows and returned
as one row. Test rows are scored in blocks, which spreads a large symbol across many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.models.forest import ForestSettings
from tickloom.models.splits import TEST_SHARE, drawn_by_symbol
from tickloom.models.trees import TreeEnsemble, fit_trees
from tickloom.operators.labels import DIRECTION, classification_dataset, examples
from tickloom.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, STUDY_RESULTS
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

FORESTS_SCHEMA = (
    "symbol string, length bigint, features array<bigint>, thresholds array<double>, "
    "up_shares array<double>"
)


def fit_and_score_by_symbol(
    candles: DataFrame,
    settings: ForestSettings = ForestSettings(),
    block_rows: int = 50_000,
) -> DataFrame:
    """Split each symbol's examples 80/20, fit a forest per symbol and score the test rows."""
    samples = classification_dataset(examples(candles))
    samples = drawn_by_symbol(samples, seed=settings.seed, stored=candles)
    samples = materialize(samples.withColumnRenamed(DIRECTION, "actual_direction"))
    train, test = (
        samples.where(F.col("split") == split) for split in ("train", "test")
    )
    passthrough_cols = [*CANDLE_KEY, "actual_direction", "split"]
    result_schema = to_arrow_schema(StructType.fromDDL(STUDY_RESULTS))

    def fit(rows: pa.Table) -> pa.Table:
        # Sort the rows so that training is deterministic for a given seed.
        rows = rows.sort_by("time")
        trees = fit_trees(_values(rows), rows["actual_direction"].to_numpy(), settings)
        arrays = {name: [array.ravel()] for name, array in trees._asdict().items()}
        return pa.table(
            {"symbol": rows["symbol"][:1], "length": rows["length"][:1], **arrays}
        )

    def score(rows: pa.Table, forest: pa.Table) -> pa.Table:
        prob_up = pa.nulls(len(rows), pa.float64())
        if len(forest):
            arrays = (
                forest[name][0].values.to_numpy() for name in TreeEnsemble._fields
            )
            trees = TreeEnsemble(
                *(array.reshape(settings.trees, -1) for array in arrays)
            )
            prob_up = pa.array(trees.score(_values(rows)))
        return (
            rows.select(passthrough_cols)
            .append_column("prob_up", prob_up)
            .cast(result_schema)
        )

    # `place` is a random rank. Test rows have the lowest ranks, and training uses the highest.
    capped_train = train.where(
        F.col("place") > F.col("length") - settings.max_train_rows
    )
    last_block = F.floor(F.col("length") * float(TEST_SHARE) / block_rows)
    forests = (
        capped_train.repartition(get_shuffle_partitions(candles.sparkSession), "symbol")
        .groupBy("symbol")
        .applyInArrow(fit, FORESTS_SCHEMA)
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    )
    test_blocks = test.withColumn("block", F.floor((F.col("place") - 1) / block_rows))
    scored = (
        test_blocks.groupBy("symbol", "block")
        .cogroup(forests.groupBy("symbol", "block"))
        .applyInArrow(score, STUDY_RESULTS)
    )
    return scored.unionByName(train.select(*passthrough_cols), allowMissingColumns=True)


def _values(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in CANDLE_VALUE_COLUMNS])
