"""Read a folder of Parquet tables that holds raw results alongside a warehouse snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.storage import input_bytes
from tallyhouse.schema import results
from tallyhouse.sources.files import filter_by_path_pattern

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a text-heavy table across all cores if it is too small for one input split per core.

    Text compresses well but is expensive to process. Larger tables are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, partition_key) if is_small else df


@dataclass(frozen=True)
class DataFolder:
    """Reads the raw result tables in ``path``, each stored as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def leaderboard(self) -> DataFrame:
        """Read language exam results, one row per exam attempt by a model."""
        return self._read("leaderboard", results.LEADERBOARD_DDL)

    def long_results(self) -> DataFrame:
        """Read logged metrics, one row per value. Later rows supersede earlier ones."""
        return self._read("long_results", results.LONG_RESULTS_DDL)

    def rag_rows(self) -> DataFrame:
        """Read RAG results, one row per question asked."""
        return self._read("rag_rows", results.RAG_ROWS_DDL)

    def bias_verdicts(self) -> DataFrame:
        """Read bias verdicts, one row per prompt template tested on a model."""
        return self._read("bias_verdicts", results.BIAS_VERDICTS_DDL)

    def bias_responses(self) -> DataFrame:
        """Read bias responses, one row per rendered template and its response."""
        return self._read("bias_responses", results.BIAS_RESPONSES_DDL)

    def audit_measures(self) -> DataFrame:
        """Read audit measures, one row per measured value. Later rows supersede earlier ones."""
        return self._read("audit_measures", results.AUDIT_MEASURES_DDL)

    def result_files(self, pattern: str | None = None) -> DataFrame:
        """Read result files, one row per file, optionally filtered with :func:`filter_by_path_pattern`."""
        files_df = repartition_if_small(
            self._read("result_files", results.RESULT_FILES_DDL), "path"
        )
        return filter_by_path_pattern(files_df, pattern) if pattern else files_df

    def jailbreak_files(self) -> DataFrame:
        """Read the jailbreak tester's output files, one row per file."""
        return repartition_if_small(
            self._read("jailbreak_files", results.RESULT_FILES_DDL), "path"
        )
