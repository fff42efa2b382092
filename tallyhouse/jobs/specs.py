"""Mapping specs for the sources that are loaded routinely."""

from tallyhouse.schema import Schema
from tallyhouse.schema.evaluation import NOT_APPLICABLE, NOT_AVAILABLE, UNKNOWN_NUMBER
from tallyhouse.schema.model import entity_table, optional

# Lookup keys for a logged result's metric, observation and model: table -> {lookup column: source column}.
LOGGED_LOOKUP_KEYS = {
    "metric": {"name": "metric_name", "type_spec": "metric_family"},
    "observation": {"name": "run_name"},
    "element": {"name": "model_name"},
}


def _build_id_lookup(table: str, **options) -> dict:
    match = {
        lookup_col: {"from": source_col}
        for lookup_col, source_col in LOGGED_LOOKUP_KEYS[table].items()
    }
    return {"lookup": {"table": table, "get": "id", "match": match, **options}}


_LOGGED_MEASURE_COLUMNS = {
    "unit": {"const": "score"},
    "error": {"const": NOT_APPLICABLE},
    "uncertainty": {"const": 0.0},
    "metric_id": _build_id_lookup("metric"),
    "observation_id": _build_id_lookup("observation"),
}


def build_logged_results_spec(project_id: int) -> dict:
    """Build a spec that appends logged values as measures and registers unknown models under ``project_id``."""
    new_model = {
        "type_spec": "model",
        "description": "Auto-created",
        "project_id": project_id,
    }
    defaults = {name: {"const": value} for name, value in new_model.items()}
    return {
        "table": "measure",
        "columns": {
            **_LOGGED_MEASURE_COLUMNS,
            "value": {"from": "metric_value", "as_type": "float"},
            "measurand_id": _build_id_lookup(
                "element", create_if_missing=True, defaults=defaults
            ),
        },
    }


def build_staged_measures_spec(placeholder_id: int) -> dict:
    """Build a spec that appends staged measures. Only the metric and observation ids are required."""

    def with_default(name: str, placeholder: str) -> dict:
        return {"expr": f"coalesce(row['{name}'], '{placeholder}')"}

    return {
        "table": "measure",
        "columns": {
            **{
                name: with_default(name, NOT_AVAILABLE)
                for name in ("value", "error", "unit", "uncertainty")
            },
            **{name: {"from": name} for name in ("metric_id", "observation_id")},
            "measurand_id": {
                "expr": f"coalesce(nullif(row['measurand_id'], '{UNKNOWN_NUMBER}'), '{placeholder_id}')"
            },
        },
    }


# Upserts measures with the last logged values, without casting them.
LOGGED_CORRECTIONS_SPEC = {
    "table": "measure",
    "mode": "upsert",
    "key": ["observation_id", "metric_id", "measurand_id"],
    "update": ["value", "unit"],
    "columns": {
        **_LOGGED_MEASURE_COLUMNS,
        "value": {"from": "metric_value"},
        "measurand_id": _build_id_lookup("element"),
    },
}

# Upserts the metrics referenced by logged results into the catalog.
LOGGED_METRICS_SPEC = {
    "table": "metric",
    "mode": "upsert",
    "key": ["type_spec", "name"],
    "pre_dedupe_on": ["type_spec", "name"],
    "columns": {
        "type_spec": {"from": "metric_family"},
        "name": {"from": "metric_name"},
        "description": {"const": "Auto-imported metric"},
    },
}

# Base spec for wide results that contain only metric values.
UNATTRIBUTED_MEASURES_SPEC = {
    "table": "measure",
    "columns": {
        "unit": {"const": NOT_APPLICABLE},
        "error": {"const": NOT_APPLICABLE},
        "uncertainty": {"const": UNKNOWN_NUMBER, "as_type": "float"},
        "observation_id": {"const": NOT_APPLICABLE},
        "measurand_id": {"const": UNKNOWN_NUMBER, "as_type": "int"},
    },
}

RUN_LOG_SCHEMA = Schema(
    entity_table(
        "run_log",
        optional("name"),
        optional("tool_name"),
        optional("created_at"),
        optional("dataset_id", "bigint"),
        optional("project_id", "bigint"),
        optional("notes"),
        optional("accuracy", "double"),
        optional("f1_score", "double"),
    )
)

# Loads the CSV logs of an evaluation harness into RUN_LOG_SCHEMA.
RUN_LOG_SPEC = {
    "table": "run_log",
    "columns": {
        "name": {"from": "run_name", "transform": "strip"},
        "tool_name": {"const": "eval-harness"},
        "created_at": {"from": "timestamp", "transform": "strip"},
        "dataset_id": {"from": "dataset_id", "as_type": "int"},
        "project_id": {"from": "project_id", "as_type": "int"},
        "notes": {
            "expr": "concat('seed=', row['seed'], ' | prompt=', row['prompt_name'])"
        },
        "accuracy": {"from": "acc", "as_type": "float"},
        "f1_score": {"from": "f1", "as_type": "float"},
    },
}
