"""Store run configs as parameter rows in the warehouse or as a single wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    every,
    isnull,
    map_from_entries,
    struct,
    when,
)

from tallyhouse.functions.numbers import to_integer
from tallyhouse.operators.frames import pick
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.runtime.literals import create_literal_df
from tallyhouse.runtime.scratch import (
    new_scratch_path,
    write_report,
    write_scratch,
    write_table,
)
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.sources.configs import RunConfigs
from tallyhouse.warehouse import Transaction, Warehouse
from tallyhouse.warehouse.changes import get_or_create

MAX_COLUMNS = 5000


def stage_configs(tx: Transaction, configs: RunConfigs) -> DataFrame:
    """Stage a configuration named after each run, with one parameter per config leaf.

    Runs that already have a configuration are skipped. Invalid configs and leaves displaced by a
    name collision are quarantined. Returns ``run_id`` and ``config_id``.
    """
    candidates = pick(configs.runs(), name="run_id", description="path")
    runs, leaves, max_id, _ = run_concurrently(
        tx.spark,
        lambda: get_or_create(tx, "configuration", candidates, ["name"], ["name"]),
        configs.leaves,
        lambda: tx.highest_id("confparam"),
        lambda: tx.set_aside("invalid_configs", configs.invalid()),
    )
    new_runs = pick(runs.filter("created"), "description", run_id="name", conf_id="id")
    parameters = leaves.withColumnRenamed("leaf_type", "param_type").join(
        new_runs, "run_id"
    )
    valid_parameters = parameters.filter("NOT displaced").drop("steps")
    run_concurrently(
        tx.spark,
        lambda: tx.append(
            "confparam",
            assign_row_numbers(
                valid_parameters, ["conf_id", "name"], "id", after=max_id
            ).rows,
        ),
        lambda: tx.set_aside("displaced_leaves", parameters.filter("displaced")),
    )
    return pick(runs, run_id="name", config_id="id")


def store_configs(warehouse: Warehouse, configs: RunConfigs) -> DataFrame:
    """Commit :func:`stage_configs` and return the runs' parameters, with separate numeric and text columns."""
    with warehouse.transaction() as tx:
        runs = stage_configs(tx, configs)
    is_number = col("param_type") == "number"
    return pick(
        warehouse["confparam"].join(
            pick(runs, "run_id", conf_id="config_id"), "conf_id"
        ),
        "run_id",
        "name",
        "param_type",
        value_text=when(~is_number, col("value")),
        value_num=when(is_number, col("value").try_cast("double")),
    )


def write_wide_configs(
    configs: RunConfigs, output_dir: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Write ``<output_dir>/configs`` with one row per run and one column per leaf, and return column stats.

    A column is typed as bigint, double or boolean if all its values match, and as string otherwise.
    To limit table width, only the ``max_columns`` most populated leaves become columns; the rest go in
    a trailing map column. Rejected input is written to ``invalid_configs`` and ``displaced_leaves``.
    """
    spark = configs.files.sparkSession
    all_leaves, _ = run_concurrently(
        spark,
        configs.leaves,
        lambda: write_report(configs.invalid(), f"{output_dir}/invalid_configs"),
    )
    leaves = all_leaves.filter("NOT displaced")
    column_stats, _ = run_concurrently(
        spark,
        lambda: write_scratch(_describe_columns(leaves)),
        lambda: write_report(
            all_leaves.filter("displaced"), f"{output_dir}/displaced_leaves"
        ),
    )
    most_populated = column_stats.rows.orderBy(
        desc("filled_runs"), "column_name"
    ).limit(max_columns)
    column_types = dict(
        sorted(most_populated.select("column_name", "data_type").collect())
    )

    selected_names = create_literal_df(
        spark,
        [{"name": name, "own": True} for name in column_types],
        "name string, own boolean",
    )
    map_exprs = [
        map_from_entries(collect_list(when(condition, struct("name", "value")))).alias(
            name
        )
        for name, condition in (("leaves", col("own")), ("more", isnull("own")))
    ]
    runs = configs.runs().join(
        leaves.join(selected_names, "name", "left").groupBy("run_id").agg(*map_exprs),
        "run_id",
        "left",
    )
    key_column, overflow_column = (
        _make_unique_name(name, column_types) for name in ("run_id", "more_leaves")
    )
    if len({name.lower() for name in column_types}) < len(column_types):
        runs = _to_case_sensitive_session(runs)
    select_exprs = [
        col("leaves")[name].cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    if column_stats.count > max_columns:
        select_exprs.append(col("more").alias(overflow_column))
    write_table(
        runs.select(col("run_id").alias(key_column), *select_exprs),
        f"{output_dir}/configs",
    )
    return column_stats.rows.drop("data_type")


def _describe_columns(leaves: DataFrame) -> DataFrame:
    leaf_type = col("leaf_type")
    text = col("value")
    number = when(leaf_type == "number", text)
    # The double distinguishes fractional values; the decimal distinguishes integers beyond double precision.
    distinct_key = struct(
        leaf_type,
        when(number.isNull(), text),
        number.try_cast("double"),
        number.try_cast("decimal(38,0)"),
    )
    data_type = (
        when(every(to_integer(number).isNotNull()), "bigint")
        .when(every(leaf_type == "number"), "double")
        .when(every(leaf_type == "boolean"), "boolean")
        .otherwise("string")
    )
    return leaves.groupBy(col("name").alias("column_name")).agg(
        count("*").alias("filled_runs"),
        count_distinct(distinct_key).alias("distinct_values"),
        data_type.alias("data_type"),
    )


def _make_unique_name(name: str, existing_columns: dict[str, str]) -> str:
    return (
        _make_unique_name(f"_{name}", existing_columns)
        if name in map(str.lower, existing_columns)
        else name
    )


def _to_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Reload ``df`` in a new case-sensitive session, allowing column names that differ only by case."""
    path = new_scratch_path(df.sparkSession, "step")
    write_table(df, path)
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", True)
    return session.read.schema(df.schema).parquet(path)
