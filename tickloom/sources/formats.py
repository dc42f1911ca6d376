"""File formats for stored tables: JSON Lines for data exchange, Parquet for analytics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tickloom.functions.numbers import nullify_non_finite


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for an exact round trip."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    stores_non_finite: bool = True

    def read(
        self, spark: SparkSession, path: str | list[str], schema: str
    ) -> DataFrame:
        """Read only the columns in `schema`, dropping any other discovered partition columns."""
        read_schema = StructType.fromDDL(schema)
        reader = (
            spark.read.format(self.name)
            .options(**self.read_options)
            .schema(read_schema)
        )
        return reader.load(path).select(*read_schema.names)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write the DataFrame to a new directory of part files."""
        if not self.stores_non_finite:
            double_cols = [
                column.name for column in df.schema if column.dataType == DoubleType()
            ]
            df = nullify_non_finite(df, double_cols)
        writer = df.write.format(self.name).options(**self.write_options)
        writer.partitionBy(*partition_by).save(path)


PARQUET = FileFormat("parquet")

# UTF-8, one LF-terminated object per row, with all keys present and microsecond UTC timestamps.
# JSON has no NaN or infinity, so these are written as null.
JSON_LINES = FileFormat(
    "json",
    read_options={"mode": "FAILFAST", "timeZone": "UTC"},
    write_options={
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]xxx",
    },
    stores_non_finite=False,
)


def to_json_line(*columns: str) -> Column:
    """Serialize the given columns as a single JSON Lines record."""
    return F.to_json(F.struct(*columns), JSON_LINES.write_options)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into `file` and `line` columns, splitting on line feeds only."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
