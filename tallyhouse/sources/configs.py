"""Parse and validate the JSON config of each bias run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    lower,
    map_entries,
    posexplode,
    struct,
    transform,
    transform_values,
    when,
)

from tallyhouse.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.frames import pick, with_column_evaluated_once
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.nested import explode_json_leaves
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.files import filter_by_path_pattern

CONFIG_PATH_PATTERN = "bias/{run_id}/config.json"

# Lists and requirements are read as JSON strings and then parsed individually, because in a single
# parse a value of the wrong type would also null out its sibling values.
_CONFIG_DDL = "config struct<aiModels: string, requirements: array<string>>"
_REQUIREMENT_DDL = """
    name string, rationale string, languages string, tolerance string, delta string, concern string,
    markup string, communities map<string, string>, inputs string, reflections string
"""


def _parse_string_array(text: Column) -> Column:
    return from_json(text, "array<string>", STRICT_JSON_OPTIONS)


_FIELD_PARSERS = {
    **dict.fromkeys(("languages", "inputs", "reflections"), _parse_string_array),
    **dict.fromkeys(("tolerance", "delta"), to_number),
}


@dataclass(frozen=True)
class RunConfigs:
    """Reads the config files in ``files``. A run has a config only if its file is a valid JSON object."""

    files: DataFrame

    def _checked(self) -> DataFrame:
        return with_column_evaluated_once(
            filter_by_path_pattern(self.files, CONFIG_PATH_PATTERN),
            "valid",
            is_json_object(col("content")),
        )

    def invalid(self) -> DataFrame:
        """Return the config files that are truncated or otherwise malformed."""
        return self._checked().filter(~col("valid")).select("run_id", "path", "content")

    def runs(self) -> DataFrame:
        """Return the ``run_id`` and ``path`` of each valid config."""
        return self._checked().filter("valid").select("run_id", "path")

    def leaves(self) -> DataFrame:
        """Flatten each valid config to one row per leaf value with :func:`explode_json_leaves`.

        If several leaves of a run flatten to the same ``name``, the one with the shorter key at the
        point where their paths diverge takes precedence. The others are flagged as ``displaced``.
        """
        leaves_df = explode_json_leaves(
            self._checked().filter("valid"), ["run_id"], "content"
        )
        row_number = F.row_number().over(
            Window.partitionBy("run_id", "name").orderBy("steps")
        )
        return materialize(leaves_df.withColumn("displaced", row_number > 1))

    def _outlined(self) -> DataFrame:
        """Return one row per run and requirement, with its JSON in ``text`` and its untyped fields in ``raw``."""
        config = from_json("content", _CONFIG_DDL, STRICT_JSON_OPTIONS)["config"]
        requirements = col("outline.requirements")
        concern_keys = transform(
            requirements,
            lambda text: lower(from_json(text, "concern string")["concern"]),
        )
        runs_df = with_column_evaluated_once(
            self._checked().filter("valid"), "outline", config
        ).withColumn("concern_keys", concern_keys)
        exploded_df = runs_df.select(
            "run_id",
            "outline.aiModels",
            "concern_keys",
            posexplode(requirements).alias("requirement_no", "text"),
        )
        return with_column_evaluated_once(
            exploded_df, "raw", from_json("text", _REQUIREMENT_DDL, STRICT_JSON_OPTIONS)
        )

    def requirements(self) -> DataFrame:
        """Return one row per run and requirement, with the run's ``models`` and a lowercase ``concern_key``.

        ``governs`` is true for the run's first requirement for that concern. Missing keys and
        invalid values (see :meth:`misfits`) are null.
        """
        concern_key = get("concern_keys", "requirement_no")
        raw_df = pick(
            self._outlined(),
            "run_id",
            "raw.*",
            models=_parse_string_array(col("aiModels")),
            requirement_no=col("requirement_no").cast("bigint"),
            concern_key=concern_key,
            governs=array_position("concern_keys", concern_key)
            == col("requirement_no") + 1,
        )
        typed_columns = {
            name: parse(col(name)) for name, parse in _FIELD_PARSERS.items()
        }
        typed_columns["communities"] = transform_values(
            "communities", lambda _, text: _parse_string_array(text)
        )
        return raw_df.withColumns(typed_columns)

    def misfits(self) -> DataFrame:
        """Return type mismatches: non-object requirements, and list or numeric fields that fail to parse."""

        def check_field(field: Column, text: Column, parsed: Column) -> Column:
            return struct(
                field.alias("field"), when(parsed.isNull(), text).alias("text")
            )

        raw, text = col("raw"), col("text")
        field_checks = [
            check_field(lit(name), raw[name], parse(raw[name]))
            for name, parse in _FIELD_PARSERS.items()
        ]
        community_checks = transform(
            map_entries(raw["communities"]),
            lambda entry: check_field(
                entry.key, entry.value, _parse_string_array(entry.value)
            ),
        )
        requirement_checks = array(
            check_field(lit("requirement"), text, json_object_keys(text)), *field_checks
        )
        check_results = inline(
            concat(requirement_checks, coalesce(community_checks, array()))
        )
        return (
            self._outlined()
            .select("run_id", "requirement_no", check_results)
            .filter(isnotnull("text"))
        )

    def attach_requirement(
        self,
        tests_df: DataFrame,
        *columns: str,
        how: str = "inner",
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``columns`` from the governing requirement for each row's ``run_id`` and ``concern``.

        If ``tests_df`` is an aggregate, pass its input as ``keys_like`` to avoid computing the aggregate twice.
        """
        governing_df = (
            self.requirements()
            .filter("governs")
            .select("run_id", "concern_key", *columns)
        )
        keyed_df, key_source_df = (
            df.withColumn("concern_key", lower("concern"))
            for df in (tests_df, tests_df if keys_like is None else keys_like)
        )
        joined_df = join_lookup(
            keyed_df,
            governing_df,
            ["run_id", "concern_key"],
            how,
            keys_like=key_source_df,
        )
        return joined_df.select(*tests_df.columns, *columns)
