"""Write and read CSV exports with Spark's built-in CSV data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Use standard CSV escaping instead of Spark's default: quotes are doubled and there is no other escape character.
_BASE_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}
_LF_CSV_OPTIONS = {**_BASE_CSV_OPTIONS, "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# On a mounted folder Hadoop would otherwise write a hidden checksum file per output file, doubling the file count.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Nulls and empty strings become empty fields."""
    writer = df.write.options(
        **_LF_CSV_OPTIONS,
        **_PRESERVE_WHITESPACE_OPTIONS,
        **_NO_CHECKSUM_OPTIONS,
        emptyValue="",
    )
    writer.partitionBy(*partition_by).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`. Only empty fields are null, so ``NA`` stays ``NA``."""
    return (
        spark.read.schema(schema)
        .options(**_LF_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
