"""Tests for reading and writing CSV. The corrupted files are synthetic test data."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import EVALUATION, CsvFiles, load
from tallyhouse.errors import SpecError
from tallyhouse.sources.csv_text import (
    FieldSpec,
    find_malformed_records,
    read_cells,
    read_records,
)
from tallyhouse.sources.files import (
    filter_by_path_pattern,
    read_csv_in_chunks,
    read_folder,
)
from tallyhouse.sources.staging import read_staging, build_staging_spec, write_staging
from tests.support.frames import (
    assert_same_rows,
    create_files_df,
    frame,
    collect_sorted_rows,
    collect_column_values,
)
from tests.support.plain import CsvFile


def generate_random_strings(
    count: int, tokens: list[str], max_tokens: int
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_csv_parsing_matches_reference_parser_on_random_input(spark):
    tokens = [
        '"',
        '"',
        '","',
        '";"',
        ",",
        ",",
        ";",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\xa0",
        "a",
        "NA",
        "\\",
        "\ufeff",
    ]
    contents = {
        str(index): text
        for index, text in enumerate(generate_random_strings(4000, tokens, 18))
    }
    files_df = create_files_df(spark, contents)
    expected_files = [CsvFile.read(*file) for file in contents.items()]

    expected_cells = [
        (file.path, record_no, position, *cell)
        for file in expected_files
        for record_no, record in file.records.items()
        for position, cell in enumerate(zip(file.header, record), 1)
    ]
    assert_same_rows(read_cells(files_df).rows, expected_cells)
    assert find_malformed_records(files_df).count() == sum(
        file.malformed + (not file.header) for file in expected_files
    )
    assert collect_sorted_rows(
        find_malformed_records(files_df).fillna({"line": ""})
    ) == collect_sorted_rows(read_cells(files_df).unreadable)


def test_long_fields_and_files_are_not_truncated(spark):
    long_text = 'a "quote",\n' * 100_000
    escaped_text = long_text.replace('"', '""')
    files_df = create_files_df(
        spark,
        {
            "field": f'x,y\n"{escaped_text}",1',
            "file": "x,y\n" + "\n" * 50_000 + "a,1\n" * 50_000,
        },
    )
    counts_df = (
        read_records(files_df, {"x": FieldSpec(["x"])}).rows.groupBy("x").count()
    )
    assert collect_sorted_rows(counts_df) == [("a", 50_000), (long_text, 1)]


def test_fields_resolve_to_first_matching_alias_per_file(spark):
    files_df = create_files_df(
        spark,
        {
            "both": "b;a;a\n1;;3",
            "second": "c,b\n,2\n1,2,3",
            "neither": "c\n1",
            "empty": "",
        },
    )
    records = read_records(
        files_df,
        {
            "x": FieldSpec(["a", "b"]),
            "y": FieldSpec(["c"], required=False, default="?"),
        },
    )
    assert collect_sorted_rows(records.rows) == [
        ("both", 1, None, "?"),
        ("second", 1, "2", None),
    ]
    assert collect_sorted_rows(records.unreadable) == [
        ("empty", None, "empty_file", ""),
        ("neither", None, "missing_column", "c"),
        ("second", 2, "malformed_record", "1,2,3"),
    ]


def test_path_patterns(spark):
    files_df = create_files_df(
        spark,
        dict.fromkeys(
            ["a/é x/12_k.csv", "a/b/c/12_k.csv", "a/b/x_k.csv", "a/b/1_kXcsv"], ""
        ),
    )
    assert collect_sorted_rows(
        filter_by_path_pattern(files_df, "a/{folder}/#_k.csv"), "folder"
    ) == [("é x",)]
    assert filter_by_path_pattern(files_df, "a/*/*.csv").count() == 2
    assert filter_by_path_pattern(files_df, "**.csv").count() == 3


def test_read_folder_accepts_directory_or_single_file(spark, tmp_path):
    path = tmp_path / "in box" / "run 1%2" / "l'été.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes("a\r\né".encode())
    [file] = read_folder(spark, f"{tmp_path}/in box/").collect()
    assert (file.path, file.content) == ("run 1%2/l'été.csv", "a\r\né")
    assert abs(file.arrived_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    assert collect_column_values(read_folder(spark, str(path)), "path") == ["l'été.csv"]
    assert collect_sorted_rows(
        read_folder(spark, str(tmp_path), "in box/{run}/*.csv"), "run"
    ) == [("run 1%2",)]
    assert read_folder(spark, str(tmp_path), "absent/*.csv").isEmpty()


def test_read_folder_includes_hidden_and_empty_data_files(spark, tmp_path):
    contents = {
        "_tmp_x.csv": "a\n1",
        ".dot.csv": "a\n2",
        "empty.csv": "",
        "ok.csv": "a\n3",
    }
    for name, text in (contents | {"_SUCCESS": "", ".ok.csv.crc": "x"}).items():
        (tmp_path / name).write_text(text)
    files_df = read_folder(spark, str(tmp_path))
    assert dict(collect_sorted_rows(files_df, "path", "content")) == contents
    assert collect_sorted_rows(read_cells(files_df).unreadable, "path", "problem") == [
        ("empty.csv", "empty_file")
    ]
    assert collect_column_values(
        read_folder(spark, f"{tmp_path}/_tmp_x.csv"), "content"
    ) == ["a\n1"]


def test_chunked_and_whole_file_reads_return_same_records_and_errors(spark, tmp_path):
    tokens = [
        '"',
        '"',
        '","',
        ",",
        ",",
        ";",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\xa0",
        "é",
        "NA",
        "\ufeff",
    ]
    contents = {
        str(index): text
        for index, text in enumerate(generate_random_strings(600, tokens, 60))
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    chunks_df = read_csv_in_chunks(spark, str(tmp_path), size=4)
    assert chunks_df.count() > 2 * len(contents)
    for fields in ({}, {"x": FieldSpec(["é", ""])}):
        expected = read_cells(create_files_df(spark, contents), fields)
        assert collect_sorted_rows(
            read_cells(chunks_df, fields).parsed
        ) == collect_sorted_rows(expected.parsed)


@pytest.mark.parametrize(
    ("style", "first_header"), [("bracketed", "<CSV_value>,"), ("plain", "CSV_value,")]
)
def test_measures_round_trip_through_staging(spark, tmp_path, style, first_header):
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "NA",
        "é🙂",
        "\0",
        "\ufeff",
        "<CSV_value>",
    ]
    texts = generate_random_strings(3000, tokens, 5)
    table = EVALUATION["measure"]
    export_dir = tmp_path / "export"
    measures_df = frame(
        spark, table.ddl, [{"value": text, "unit": text} for text in texts]
    )
    write_staging(measures_df, table, str(export_dir), style)

    assert all(
        path.read_text("utf-8").startswith(first_header)
        for path in export_dir.glob("*.csv")
    )
    staged_df = read_staging(spark, table, str(export_dir), style).select(
        "value", "unit"
    )
    assert_same_rows(staged_df, [(text or None, text or None) for text in texts])


def test_write_staging_rejects_existing_path_and_unknown_header_style(spark, tmp_path):
    table = EVALUATION["measure"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_staging(frame(spark, table.ddl, []), table, str(tmp_path))
    with pytest.raises(SpecError, match="header style"):
        write_staging(
            frame(spark, table.ddl, []), table, str(tmp_path / "new"), "curly"
        )


def test_exported_observations_load_into_another_warehouse(spark, warehouse, tmp_path):
    table = EVALUATION["observation"]
    export_dir = str(tmp_path / "export")
    observation = (
        1,
        'a "b"',
        "two\nlines",
        " me ",
        datetime(2025, 3, 30, 2, 30),
        4,
        5,
        6,
    )
    write_staging(frame(spark, table.ddl, [observation]), table, export_dir)
    load(warehouse, CsvFiles(read_folder(spark, export_dir)), build_staging_spec(table))
    assert collect_sorted_rows(warehouse["observation"]) == [observation]
