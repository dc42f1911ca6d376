"""Train direction models and store them with their scores."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_literal
from tickloom.jobs.reports import Report, report
from tickloom.models import studies
from tickloom.models.evaluation import brier
from tickloom.models.forest import (
    DirectionModel,
    ForestSettings,
    fit_forest,
    training_set,
)
from tickloom.models.samples import (
    CLOSE_FEATURES,
    ROLLING_FEATURES,
    candle_samples,
    feature_samples,
)
from tickloom.models.splits import past_and_future, shuffled_split, time_cutoff
from tickloom.operators.labels import DIRECTION
from tickloom.schemas import STUDY_RESULTS
from tickloom.sources.formats import PARQUET
from tickloom.sources.stores import SnapshotTable, Version, VersionedStore
from tickloom.sources.tables import create_local_df

SCORES_SCHEMA = "symbol string, time timestamp, prob_up double"
MODEL_RECORDS_SCHEMA = (
    "version int, cutoff timestamp, train_rows bigint, validation_rows bigint, brier double, "
    "incumbent_brier double, promoted boolean, serving_version int"
)


class ModelStore:
    """Versioned storage for direction models in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedStore(spark, path)
        self._spark, self._path = spark, path

    def add(self, model: DirectionModel, tag: str | None = None) -> Version:
        """Save a model and its feature list as a new version."""
        return self.versions.add(lambda folder: model.save(self._spark, folder), tag)

    def newest(self) -> DirectionModel:
        """Load the latest model version."""
        version = self.versions.latest()
        if version is None:
            raise FileNotFoundError(f"no model has been saved in {self._path}")
        return DirectionModel.load(self._spark, version.folder)


class ServingModel(NamedTuple):
    """A promoted model, its version, and its training cutoff in epoch microseconds."""

    model: DirectionModel
    version: int | None
    trained_until: int | None


class ModelRegistry:
    """Tracks every retrained model, its validation metrics, and the current serving version.

    A model and its metadata record are published atomically, so an interrupted retraining has no
    effect and a model is never served without being evaluated against the incumbent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedStore(spark, path)
        self._in_memory: dict[int, DirectionModel] = {}

    def records(self) -> DataFrame:
        """Return one metadata row per model version."""
        record_paths = [f"{version.folder}/record" for version in self._versions.all()]
        if not record_paths:
            return create_local_df(self._spark, [], MODEL_RECORDS_SCHEMA)
        return self._spark.read.schema(MODEL_RECORDS_SCHEMA).parquet(*record_paths)

    def serving(self) -> ServingModel:
        """Return the most recently promoted model, or a blank model if none has been promoted."""
        promoted = (
            self.records().filter("promoted").select("version", F.unix_micros("cutoff"))
        )
        latest = promoted.orderBy(F.desc("version")).first()
        if latest is None:
            return ServingModel(DirectionModel(None), None, None)
        version, trained_until = latest
        if version not in self._in_memory:
            folder = next(
                saved.folder
                for saved in self._versions.all()
                if saved.number == version
            )
            self._in_memory = {
                version: DirectionModel.load(self._spark, f"{folder}/model")
            }
        return ServingModel(self._in_memory[version], version, trained_until)

    def retrain(
        self, samples: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> Report:
        """Train a new version and promote it if its Brier score is lower than the serving model's.

        Both models are validated on the latest 20% of the samples. Any part of that range in the
        serving model's training period is excluded, so neither is evaluated on its training data.
        """
        incumbent, serving_version, trained_until = self.serving()
        cutoff = F.greatest(time_cutoff(samples), timestamp_literal(trained_until))
        train_df, validation_df = past_and_future(samples, cutoff)
        with training_set(train_df, ROLLING_FEATURES, settings) as training:
            challenger = training.fit(settings)

        scored_df = challenger.score(
            incumbent.score(validation_df).withColumnRenamed("prob_up", "earlier")
        )
        validation_rows, challenger_brier, incumbent_brier = scored_df.agg(
            F.count("*"), brier(F.col("prob_up")), brier(F.col("earlier"))
        ).first()
        if challenger_brier is None:
            return report("retrain", "too few samples to train and validate a model")

        version = self._versions.next_number()
        promoted = incumbent_brier is None or challenger_brier < incumbent_brier
        serving_version = version if promoted else serving_version
        values = (
            version,
            None,
            training.size,
            validation_rows,
            challenger_brier,
            incumbent_brier,
            promoted,
            serving_version,
        )
        record = create_local_df(
            self._spark, [values], MODEL_RECORDS_SCHEMA
        ).withColumn("cutoff", cutoff)

        def write_version(folder: str) -> None:
            challenger.save(self._spark, f"{folder}/model")
            PARQUET.write(record, f"{folder}/record")

        self._versions.add(write_version)
        if promoted:
            self._in_memory = {version: challenger}
        return report(
            "retrain",
            version=version,
            brier=challenger_brier,
            to_beat=incumbent_brier,
            promoted=promoted,
        )


def evaluate_direction_model(
    candles: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Label the candles, split them randomly 80/20, train one forest and score the test set."""
    samples = shuffled_split(candle_samples(candles), seed=settings.seed)
    return studies.score_held_out(samples, settings)


def run_direction_study(candles: DataFrame, results_path: str) -> Report:
    """Store the results of `evaluate_direction_model`. The job fails if no test row was scored."""
    results_table = SnapshotTable(candles.sparkSession, results_path, STUDY_RESULTS)
    folder = results_table.replace(evaluate_direction_model(candles))
    scored_df = results_table.read().withColumnRenamed("actual_direction", DIRECTION)
    metrics = scored_df.agg(
        F.count("*").alias("examples"),
        F.count("prob_up").alias("scored"),
        brier(F.col("prob_up")).alias("brier"),
    ).first()
    failure = (
        None if metrics["scored"] else "too few examples to train and test a model"
    )
    return report("train", failure, folder=folder, **metrics.asDict())


def train_feature_model(
    samples: DataFrame, models_path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train and save a forest on rolling features, holding out and scoring the latest 20%."""
    train_df, test_df = past_and_future(samples, time_cutoff(samples))
    model = fit_forest(train_df, ROLLING_FEATURES, settings)
    ModelStore(samples.sparkSession, models_path).add(model)
    return model.score(test_df)


def train_feed_model(
    candles: DataFrame, models_path: str, settings: ForestSettings = ForestSettings()
) -> Report:
    """Train and save a forest on close-price features only, for scoring the feed's candles."""
    model = fit_forest(
        feature_samples(candles, CLOSE_FEATURES), CLOSE_FEATURES, settings
    )
    version = ModelStore(candles.sparkSession, models_path).add(model)
    failure = "no candle has all features and a label" if model.is_blank else None
    return report("train feed model", failure, folder=version.folder)


def store_scores(scored_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the scores table, which excludes labels, and return the stored rows."""
    scores_table = SnapshotTable(scored_df.sparkSession, path, SCORES_SCHEMA)
    scores_table.replace(scored_df)
    return scores_table.read()


def tune_model(samples: DataFrame, output_path: str) -> DataFrame:
    """Tune the forest, save the trials and best model under `output_path`, and return the trials."""
    spark = samples.sparkSession
    tuning_result = studies.tune(samples)
    ModelStore(spark, f"{output_path}/models").add(tuning_result.best)
    trials_table = SnapshotTable(spark, f"{output_path}/trials", studies.TRIALS)
    trials_table.replace(tuning_result.trials)
    return trials_table.read()
