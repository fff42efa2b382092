"""End-to-end imports for each evaluation tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.numbers import to_number
from tallyhouse.importers import bias, boards, jailbreak, leaderboard, rag, run_tree
from tallyhouse.operators.frames import pick
from tallyhouse.queries.outputs import create_warehouse, open_snapshot_warehouse
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.sources.data_folder import DataFolder
from tallyhouse.warehouse import Snapshot


def import_rag_aggregates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the per-language RAG aggregate files into the existing warehouse, and return the new measures."""
    files = DataFolder(spark, data_dir).result_files(rag.AGGREGATE_FILES)
    measures = rag.import_aggregates(
        open_snapshot_warehouse(spark, data_dir, out_dir), files
    )
    return measures.select(
        *("path", "record_no", "metric_name", "language", "unit"),
        to_number("value").alias("value_num"),
        *("metric_id", "observation_id", "measurand_id"),
    )


def import_rag_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every field of the raw RAG rows as a measure in a new warehouse, and return the measures."""
    rag_df = DataFolder(spark, data_dir).rag_rows()
    catalog = Snapshot(spark, data_dir)["metric"]
    measures = rag.import_details(create_warehouse(spark, out_dir), rag_df, catalog)
    value_text = when(isnull("value_num"), col("value"))
    return pick(
        measures,
        "row_no",
        "metric_id",
        "run_id",
        "metric_name",
        value_text=value_text,
        value_num="value_num",
    )


def rag_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw RAG rows per language, store the results as measures, and rebuild the table from them."""
    return rag.round_trip_aggregates(
        create_warehouse(spark, out_dir), DataFolder(spark, data_dir).rag_rows()
    )


def import_bias_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the per-language means of the bias summary files into the existing warehouse."""
    files = DataFolder(spark, data_dir).result_files(bias.SUMMARY_FILES)
    measures = bias.import_summaries(
        open_snapshot_warehouse(spark, data_dir, out_dir), files
    )
    return measures.select(
        "path",
        "slice",
        "metric_name",
        "value_num",
        "observation_name",
        "measurand_name",
        "metric_id",
    )


def import_bias_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store bias verdicts, prompts and responses as text measures in a new warehouse, and return them."""
    data = DataFolder(spark, data_dir)
    import_result = bias.import_details(
        create_warehouse(spark, out_dir),
        data.bias_verdicts(),
        data.bias_responses(),
        RunConfigs(data.result_files()),
        Snapshot(spark, data_dir)["metric"],
    )
    return import_result.measures.select(
        "source",
        "row_no",
        "run_id",
        "language",
        "model",
        "metric_id",
        "metric_name",
        "value",
        "unit",
    )


def import_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse from the exam leaderboard, and read its scores back."""
    warehouse = create_warehouse(spark, out_dir)
    board = DataFolder(spark, data_dir).leaderboard()
    leaderboard.import_exam_results(
        warehouse, board, Snapshot(spark, data_dir)["metric"]
    )
    return leaderboard.read_stored_scores(warehouse)


def import_board_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the source leaderboard files into the existing warehouse, and return the new measures."""
    files = DataFolder(spark, data_dir).result_files(boards.BOARD_FILES)
    measures = boards.import_boards(
        open_snapshot_warehouse(spark, data_dir, out_dir), files
    )
    return measures.withColumnRenamed("id", "measure_id").select(
        *("path", "record_no", "metric_id", "model_name", "value", "unit"),
        *("measure_id", "observation_id", "eval_id", "tool_id", "measurand_id"),
    )


def import_run_tree_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import every cell of the bias run files into the existing warehouse, and return the new measures."""
    files = DataFolder(spark, data_dir).result_files(run_tree.RUN_TREE_FILES)
    measures = run_tree.import_run_tree(
        open_snapshot_warehouse(spark, data_dir, out_dir), files
    )
    return measures.withColumnRenamed("id", "measure_id").select(
        *("path", "record_no", "metric_name", "value"),
        *("measure_id", "observation_id", "eval_id", "metric_id", "measurand_id"),
    )


def import_jailbreak_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every cell of the jailbreak result files as a measure in a new warehouse, and return the measures."""
    data = DataFolder(spark, data_dir)
    primary_files = data.jailbreak_files()
    extra_files = data.result_files(jailbreak.JAILBREAK_FILES).join(
        primary_files.select("path"), "path", "left_anti"
    )
    return jailbreak.import_results(
        create_warehouse(spark, out_dir), primary_files.unionByName(extra_files)
    )
