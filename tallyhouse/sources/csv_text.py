"""Parse a DataFrame of CSV files, each with its own header and delimiter.

Spark's CSV reader applies one header and one delimiter to all files in a scan. Result files differ
in both, so their content is parsed with Spark's string functions instead.

Parsing rules: a leading byte order mark (BOM) is dropped. The first line is the header, and the
delimiter is ``;`` if that line contains one, otherwise ``,``. Quoted fields may contain delimiters,
line breaks and doubled quotes. Blank lines are skipped. A record with more fields than the header
is malformed; in a shorter record the trailing fields are missing. Fields are not trimmed. If a
header name is duplicated, the first occurrence is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    locate,
    nullif,
    nullifzero,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.text import WHITESPACE_PATTERN, normalize_header
from tallyhouse.operators.frames import all_of, any_of, pick, with_column_evaluated_once
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import task_count
from tallyhouse.runtime.storage import is_small

# Tokens that pandas and spreadsheets write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Error codes for unreadable records and files.
MALFORMED = "malformed_record"
EMPTY_FILE = "empty_file"
MISSING_COLUMN = "missing_column"
NO_USABLE_COLUMN = "no_usable_column"
COLLIDING_HEADERS = "colliding_headers"

LARGE_FILE_BYTES = 1 << 20
_LINES_PER_BLOCK = 1000

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_LINE_BREAK_PATTERN = (
    rf"\r?\n(?:[{WHITESPACE_PATTERN}&&[^\n]]*+\n)*+(?!{WHITESPACE_PATTERN}*+\z)"
)


@dataclass(frozen=True)
class FieldSpec:
    """A column to extract, read from the first of ``headers`` present in a file.

    If none is present, the file is rejected when the field is ``required``; otherwise the field is
    set to ``default``. A missing value in a column that is present is null.
    """

    headers: Sequence[str]
    required: bool = True
    default: str | None = None


@dataclass(frozen=True)
class ParsedRecords:
    """The result of parsing CSV files: one row per record, plus one for each file without records.

    ``problem`` is null unless the record or the file cannot be read; ``line`` then holds the text
    of the record, or of the file's header.
    """

    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The well-formed records of the accepted files."""
        return self.parsed.where(isnull("problem") & isnotnull("record_no")).drop(
            "problem", "line"
        )

    @property
    def unreadable(self) -> DataFrame:
        """Malformed records and rejected files. Rejected files have a null ``record_no``."""
        return self.parsed.where(isnotnull("problem")).select(
            "path", "record_no", "problem", "line"
        )

    def materialized(self) -> ParsedRecords:
        """Materialize the records so that a job can reuse them without parsing the files again."""
        return ParsedRecords(materialize(self.parsed))


def _regex_for_delimiter(
    delimiter: Column, build_regex: Callable[[str], str]
) -> Column:
    return when(delimiter == ";", build_regex(";")).otherwise(build_regex(","))


def _line_regex(delimiter: str) -> str:
    # A quote opens a quoted field only at the start of a field. Elsewhere it is a literal character.
    return rf'(?:[^"\r\n]++|(?<![^{delimiter}\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))*+'


def _unquote(field: Column) -> Column:
    regex = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = replace(regexp_extract(field, regex, 1), lit('""'), lit('"'))
    return (
        when(~field.startswith('"'), field)
        .when(
            locate('"', field, 2) == length(field),
            substring(field, 2, length(field) - 2),
        )
        .otherwise(concat(unescaped, regexp_extract(field, regex, 2)))
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields, with fast paths for the common cases of no or all fields quoted."""
    inner_text = substring(line, 2, length(line) - 2)
    quoted_delimiter = concat(lit('"'), delimiter, lit('"'))
    all_quoted = (
        line.startswith('"')
        & line.endswith('"')
        & ~replace(inner_text, quoted_delimiter).contains('"')
    )
    field_regex = _regex_for_delimiter(
        delimiter, lambda d: f"{d}((?:{_QUOTED_FIELD_PATTERN})?+[^{d}]*+)"
    )
    return (
        when(~line.contains('"'), split(line, delimiter))
        .when(all_quoted, split(inner_text, quoted_delimiter))
        .otherwise(
            transform(
                regexp_extract_all(concat(delimiter, line), field_regex, 1), _unquote
            )
        )
    )


def null_if_missing(field: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    return when(~field.isin(*missing), field)


def with_header(files_df: DataFrame) -> DataFrame:
    """Add each file's ``delimiter`` and ``header``. An empty file has an empty ``header`` array."""
    content = col("content")
    delimiter = col("delimiter")
    without_bom = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    first_line = regexp_substr(
        content, _regex_for_delimiter(delimiter, lambda d: rf"\A{_line_regex(d)}")
    )
    header = when(content == "", array()).otherwise(
        split_fields(col("header"), delimiter)
    )
    prepared_df = (
        files_df.withColumn("content", without_bom)
        .withColumn(
            "delimiter",
            when(substring_index(content, "\n", 1).contains(";"), ";").otherwise(","),
        )
        .withColumn("header", coalesce(first_line, lit("")))
    )
    return with_column_evaluated_once(prepared_df, "header", header)


def with_blocks(files_df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Replace ``content`` in the output of :func:`with_header` with ``lines``, an array of raw records.

    Large files are split into blocks and repartitioned across all tasks, so only finding the record
    boundaries runs in a single task. ``lines_before`` counts the records in a file's earlier blocks.
    Other files are one block each and are not shuffled. ``lines`` is null for files that fail ``condition``.
    """
    record_regex = _regex_for_delimiter(
        col("delimiter"),
        lambda d: rf"(?:\A{_line_regex(d)}|\G){_LINE_BREAK_PATTERN}({_line_regex(d)})",
    )
    lines = regexp_extract_all("content", record_regex, 1)
    lines = lines if condition is None else when(condition, lines)

    def to_single_block(df: DataFrame) -> DataFrame:
        return df.withColumns({"lines": lines, "lines_before": lit(0)}).drop("content")

    if is_small(files_df):
        return to_single_block(files_df)
    is_large = octet_length("content") > LARGE_FILE_BYTES
    offsets = sequence(
        lit(0), greatest(size("all_lines") - 1, lit(0)), lit(_LINES_PER_BLOCK)
    )
    blocks = transform(
        offsets,
        lambda offset: struct(
            offset, F.slice("all_lines", offset + 1, _LINES_PER_BLOCK)
        ),
    )
    repartitioned_df = (
        with_column_evaluated_once(files_df.where(is_large), "all_lines", lines)
        .select("*", inline(blocks).alias("lines_before", "lines"))
        .drop("content", "all_lines")
        .repartition(task_count(files_df.sparkSession), "path", "lines_before")
    )
    return to_single_block(files_df.where(~is_large)).unionByName(repartitioned_df)


def _explode_lines(files_df: DataFrame, condition: Column | None = None) -> DataFrame:
    exploded_df = with_blocks(files_df, condition).select(
        "*", posexplode_outer("lines").alias("record_no", "line")
    )
    record_no = col("lines_before").cast("bigint") + col("record_no") + 1
    if "records_before" in files_df.columns:
        # The input is chunked. If a file yields no records, keep only its first chunk's placeholder row.
        exploded_df = exploded_df.where(
            isnotnull("record_no") | (col("records_before") == 0)
        )
        record_no += col("records_before")
    return exploded_df.withColumn("record_no", record_no).drop("lines", "lines_before")


def explode_records(
    files_df: DataFrame,
    condition: Column | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Explode the output of :func:`with_header` into one row per record.

    Adds ``record_no`` (1-based), ``line``, ``cells`` (with ``missing`` tokens as null) and ``well_formed``.
    A file that has no records or fails ``condition`` keeps one row with nulls in these columns.
    """
    cells = transform(
        split_fields(col("line"), col("delimiter")),
        lambda cell: null_if_missing(cell, missing),
    )
    records_df = with_column_evaluated_once(
        _explode_lines(files_df, condition), "cells", cells
    )
    return records_df.withColumn(
        "well_formed", array_size("cells") <= array_size("header")
    )


def find_malformed_records(files_df: DataFrame) -> DataFrame:
    """Return malformed records and empty files, as in :attr:`ParsedRecords.unreadable`, without a full parse."""
    line = col("line")
    delimiter = col("delimiter")
    column_count = size("header")
    delimiter_count = octet_length(line) - octet_length(replace(line, delimiter))
    has_extra_fields = when(
        delimiter_count >= column_count,
        size(split_fields(line, delimiter)) > column_count,
    )
    invalid_df = _explode_lines(with_header(files_df)).where(
        has_extra_fields | (column_count == 0)
    )
    return pick(
        invalid_df,
        "path",
        "record_no",
        problem=when(column_count == 0, EMPTY_FILE).otherwise(MALFORMED),
        line="line",
    )


def find_header_position(header: Column, names: Sequence[str]) -> Column:
    """Return the 1-based position of the first of ``names`` present in ``header``, or null if none is."""
    return coalesce(*[nullifzero(array_position(header, name)) for name in names]).cast(
        "int"
    )


def read_records(
    files_df: DataFrame,
    fields: Mapping[str, FieldSpec],
    *,
    normalize_headers: bool = False,
    need_any: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
) -> ParsedRecords:
    """Read ``fields`` as strings from every record. Other columns of ``files_df`` are kept.

    With ``normalize_headers``, fields are matched by normalized header, and files whose headers collide
    after normalization are rejected. With ``need_any``, files with none of the fields are rejected.
    """
    records_df = _with_fields(files_df, fields, normalize_headers, need_any, missing)
    return ParsedRecords(records_df.select(*_record_columns(files_df, fields)))


def read_cells(
    files_df: DataFrame,
    fields: Mapping[str, FieldSpec] | None = None,
    *,
    skip_repeated_headers: bool = False,
) -> ParsedRecords:
    """Read files with arbitrary headers in long format: one row per well-formed record and header column.

    Each row has the columns added by :func:`explode_cells` and the ``fields`` of its record.
    """
    fields = fields or {}
    # Report each unreadable record or file once, regardless of its column count.
    header = when(isnull("problem"), col("header")).otherwise(array(lit("")))
    cells_df = explode_cells(
        _with_fields(files_df, fields).withColumn("header", header),
        skip_repeated_headers,
    )
    return ParsedRecords(
        cells_df.select(
            *_record_columns(files_df, fields), "column_no", "column_name", "value"
        )
    )


def _record_columns(files_df: DataFrame, fields: Mapping[str, FieldSpec]) -> list[str]:
    file_columns = [
        name
        for name in files_df.columns
        if name not in ("arrived_at", "content", "records_before", *fields)
    ]
    return [*file_columns, "record_no", "problem", "line", *fields]


def _with_fields(
    files_df: DataFrame,
    fields: Mapping[str, FieldSpec],
    normalize_headers: bool = False,
    need_any: bool = False,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    with_header_df = with_header(files_df)
    header = col("header")
    if normalize_headers:
        with_header_df = with_column_evaluated_once(
            with_header_df, "header", transform(header, normalize_header)
        )
    positions = array(
        *[find_header_position(header, field.headers) for field in fields.values()]
    )
    position_by_field = {
        name: col("positions")[index] for index, name in enumerate(fields)
    }

    file_problem = (
        when(size(header) == 0, EMPTY_FILE)
        .when(
            lit(normalize_headers) & (size(array_distinct(header)) < size(header)),
            COLLIDING_HEADERS,
        )
        .when(
            any_of(
                position_by_field[name].isNull()
                for name, field in fields.items()
                if field.required
            ),
            MISSING_COLUMN,
        )
        .when(
            lit(need_any)
            & all_of(position.isNull() for position in position_by_field.values()),
            NO_USABLE_COLUMN,
        )
    )
    validated_df = with_column_evaluated_once(
        with_header_df, "positions", positions
    ).withColumn("problem", file_problem)

    is_malformed = ~col("well_formed")
    return explode_records(validated_df, isnull("problem"), missing).withColumns(
        {
            "problem": when(is_malformed, MALFORMED).otherwise(col("problem")),
            "line": when(is_malformed, col("line")).when(
                isnotnull("problem"), array_join(header, ",")
            ),
            **{
                name: _value(field, position_by_field[name])
                for name, field in fields.items()
            },
        }
    )


def _value(field: FieldSpec, position: Column) -> Column:
    cell = try_element_at("cells", position)
    return (
        cell
        if field.default is None
        else when(position.isNull(), field.default).otherwise(cell)
    )


def explode_cells(
    records_df: DataFrame, skip_repeated_headers: bool = False
) -> DataFrame:
    """Explode the output of :func:`explode_records` into one row per record and header column.

    Adds ``column_no`` (1-based), the header as ``column_name``, and ``value``, which is null
    unless the record is well-formed.
    """
    index = col("column_no")
    cells_df = records_df.select(
        "*", posexplode("header").alias("column_no", "column_name")
    )
    if skip_repeated_headers:
        cells_df = cells_df.where(
            array_position("header", col("column_name")) == index + 1
        )
    return cells_df.withColumns(
        {
            "column_no": index.cast("bigint") + 1,
            "value": when(col("well_formed"), get("cells", index)),
        }
    )


def name_empty_headers(cells_df: DataFrame) -> DataFrame:
    """Replace empty column names with ``Unnamed: <column_no - 1>``, as pandas does."""
    default_name = concat(lit("Unnamed: "), col("column_no") - 1)
    return cells_df.withColumn(
        "column_name", coalesce(nullif("column_name", lit("")), default_name)
    )
