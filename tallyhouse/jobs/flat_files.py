"""Ingest flat files whose headers vary between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.operators.frames import pick
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_numbers
from tallyhouse.quality.keys import require_parents
from tallyhouse.runtime.threads import run_concurrently
from tallyhouse.schema import Schema, Table
from tallyhouse.schema.model import entity_table, foreign_key_to, bridge_table, optional
from tallyhouse.sources.csv_text import FieldSpec, ParsedRecords, read_records
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.changes import add_absent, get_or_create

STUDY_KEY = ("study_number", "region", "island")

BIRD_SURVEY_SCHEMA = Schema(
    entity_table("study", *map(optional, STUDY_KEY), natural_key=STUDY_KEY),
    entity_table("species", optional("species_name"), natural_key=["species_name"]),
    bridge_table("study_species", study="study", species="species"),
    entity_table(
        "individual",
        foreign_key_to("species", "species_id"),
        optional("individual_id"),
        optional("sample_number", "bigint"),
        optional("sex"),
        optional("culmen_len", "double"),
        optional("culmen_depth", "double"),
        optional("flipper_len", "double"),
        optional("body_mass_g", "double"),
        optional("egg", "boolean"),
        optional("comments"),
    ),
)

# Normalized header aliases for each bird survey field, in priority order.
BIRD_HEADER_ALIASES = {
    "study_number": ("year", "studyname", "study_number"),
    "region": ("region",),
    "island": ("island",),
    "species_name": ("species", "species_name"),
    "individual_id": ("individual_id", "individualid"),
    "sample_number": ("sample_number", "smaple_number"),
    "sex": ("sex",),
    "culmen_len": ("bill_length_mm", "culmen_length_mm", "culmen_len"),
    "culmen_depth": ("bill_depth_mm", "culmen_depth_mm", "culmen_depth"),
    "flipper_len": ("flipper_length_mm", "flipper_len"),
    "body_mass_g": ("body_mass_g", "body_mass"),
    "egg": ("egg", "clutch_completion"),
    "comments": ("comments",),
}

# Default values for columns missing from a file.
BIRD_DEFAULTS = {"region": "Palmer Archipelago", "study_number": "NA"}

_FILE_ORDER = ("path", "record_no")


def conform_files(files: DataFrame, table: Table) -> ParsedRecords:
    """Read files as rows of ``table``, matching headers to its columns by exact name or alias.

    Unknown columns are dropped and missing columns are null. Files with no matching column are unreadable.
    """
    fields = {
        attribute.name: FieldSpec(attribute.spellings, required=False)
        for attribute in table.attributes
    }
    parsed = read_records(files, fields, need_any=True).parsed
    metadata_columns = [*_FILE_ORDER, "problem", "line"]
    return ParsedRecords(
        conform_to_schema(parsed, table, metadata_columns).select(
            *metadata_columns, *table.columns
        )
    )


def normalize_bird_surveys(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Normalize flat bird survey files into the tables of ``BIRD_SURVEY_SCHEMA``.

    Study and species ids are assigned in order of first appearance. Returns the new individuals
    with their source file, record number, study and species.
    """
    fields = {
        name: FieldSpec(aliases, False, BIRD_DEFAULTS.get(name))
        for name, aliases in BIRD_HEADER_ALIASES.items()
    }
    with warehouse.transaction() as tx:
        records = read_records(files, fields, normalize_headers=True).materialized()

        def get_or_create_ids(table: str) -> DataFrame:
            key = tx.schema[table].natural_key
            dimension_df = get_or_create(
                tx, table, records.rows.select(*key, *_FILE_ORDER), key, _FILE_ORDER
            )
            return dimension_df.select(*key, col("id").alias(f"{table}_id"))

        studies, species, max_id, _ = run_concurrently(
            tx.spark,
            lambda: get_or_create_ids("study"),
            lambda: get_or_create_ids("species"),
            lambda: tx.highest_id("individual"),
            lambda: tx.set_aside("unreadable", records.unreadable),
        )
        birds = join_lookup(records.rows, studies, STUDY_KEY, nulls_match=True)
        birds = join_lookup(
            birds, species, "species_name", nulls_match=True, keys_like=records.rows
        )
        birds = assign_row_numbers(birds, _FILE_ORDER, "id", after=max_id).rows
        write_result, _ = run_concurrently(
            tx.spark,
            lambda: tx.append(
                "individual",
                birds,
                [*_FILE_ORDER, "species_name", "study_id", *STUDY_KEY],
            ),
            lambda: add_absent(
                tx,
                "study_species",
                pick(birds, left_id="study_id", right_id="species_id").distinct(),
            ),
        )
        require_parents(tx)
    return write_result.rows
