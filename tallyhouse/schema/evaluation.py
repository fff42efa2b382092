"""The evaluation warehouse schema: 17 entity tables and 4 bridge tables around one fact table, ``measure``.

A *project* runs *evaluations*. An *observation* is one run of a *tool* on a *dataset* within an
evaluation. A *measure* is the value that an observation recorded for a *metric* on an *element*.
"""

from tallyhouse.schema.model import (
    Attribute,
    Schema,
    choice,
    entity_table,
    foreign_key_to,
    bridge_table,
    number,
    subtype_table,
    text,
)

# Allowed values for the enum columns.
LICENSING = ("Proprietary", "Open_source")
EVALUATION_STATUS = ("Processing", "Custom", "Archived", "Pending", "Done")
PROJECT_STATUS = ("Created", "Ready", "Archived", "Closed", "Pending")
DATASET_TYPE = ("Training", "Test", "Validation")

# Placeholders that imports write to a required column when the source has no value.
NOT_AVAILABLE = "Not Available"
NOT_APPLICABLE = "NA"
UNKNOWN_NUMBER = 999

_NAMED_ENTITY_ATTRIBUTES = (text("name"), text("description"))
_LICENSING = choice("licensing", LICENSING)
_TYPE_SPEC = text("type_spec", max_length=50)

EVALUATION = Schema(
    # Evaluations and their context: projects, legal requirements, tools and configurations.
    entity_table(
        "project", text("name"), choice("status", PROJECT_STATUS), natural_key=["name"]
    ),
    entity_table(
        "legalrequirement",
        text("legal_ref"),
        text("standard"),
        text("principle"),
        foreign_key_to("project", "project_1_id"),
    ),
    entity_table(
        "tool",
        text("name"),
        text("source"),
        text("version"),
        _LICENSING,
        natural_key=["name", "version"],
    ),
    entity_table("configuration", *_NAMED_ENTITY_ATTRIBUTES, natural_key=["name"]),
    entity_table(
        "confparam",
        *_NAMED_ENTITY_ATTRIBUTES,
        text("param_type"),
        text("value"),
        foreign_key_to("configuration", "conf_id"),
    ),
    entity_table(
        "evaluation",
        choice("status", EVALUATION_STATUS),
        foreign_key_to("configuration", "config_id"),
        foreign_key_to("project", "project_id"),
        natural_key=["project_id", "config_id"],
    ),
    # Measured elements, their subtypes and data shapes.
    entity_table(
        "datashape",
        text("accepted_target_values"),
        natural_key=["accepted_target_values"],
    ),
    entity_table(
        "element",
        *_NAMED_ENTITY_ATTRIBUTES,
        _TYPE_SPEC,
        foreign_key_to("project", "project_id"),
        natural_key=["name", "type_spec", "project_id"],
    ),
    subtype_table(
        "dataset",
        "element",
        text("source"),
        text("version"),
        _LICENSING,
        choice("dataset_type", DATASET_TYPE, aliases=("type",)),
        foreign_key_to("datashape", "datashape_id"),
    ),
    subtype_table(
        "model",
        "element",
        text("pid"),
        text("data"),
        text("source"),
        _LICENSING,
        foreign_key_to("dataset", "dataset_id"),
    ),
    subtype_table(
        "feature",
        "element",
        number("min_value"),
        number("max_value"),
        text("feature_type"),
        foreign_key_to("datashape", "features_id"),
        foreign_key_to("datashape", "date_id"),
    ),
    # The metric catalog.
    entity_table(
        "metric",
        *_NAMED_ENTITY_ATTRIBUTES,
        _TYPE_SPEC,
        natural_key=["type_spec", "name"],
    ),
    subtype_table("direct", "metric"),
    subtype_table("derived", "metric", text("expression")),
    entity_table("metriccategory", *_NAMED_ENTITY_ATTRIBUTES, natural_key=["name"]),
    # Evaluation results.
    entity_table(
        "observation",
        *_NAMED_ENTITY_ATTRIBUTES,
        text("observer"),
        Attribute("when_observed", "timestamp_ntz", aliases=("whenObserved",)),
        foreign_key_to("dataset", "dataset_2_id"),
        foreign_key_to("evaluation", "eval_id"),
        foreign_key_to("tool", "tool_id"),
        natural_key=["name"],
    ),
    entity_table(
        "measure",
        text("unit"),
        text("value"),
        text("error"),
        number("uncertainty"),
        foreign_key_to("metric", "metric_id"),
        foreign_key_to("observation", "observation_id"),
        foreign_key_to("element", "measurand_id"),
        natural_key=["observation_id", "metric_id", "measurand_id"],
    ),
    # Bridge tables for many-to-many relationships.
    bridge_table("metriccategory_metric", metrics="metric", category="metriccategory"),
    bridge_table("derived_metric", baseMetric="metric", derivedBy="derived"),
    bridge_table("evaluation_element", eval="evaluation", ref="element"),
    bridge_table("evaluates_eval", evalu="evaluation", evaluates="element"),
)
