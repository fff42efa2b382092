"""List and read input files on the executors.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, but tools do
produce such files. Tasks therefore use ``pyarrow.fs``, which supports mounted folders, S3, GCS, Azure and HDFS.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from tallyhouse.functions.text import WHITESPACE_CHARS

# Pickle this module by value so that executors need pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "arrived_at": pa.timestamp("us"), "uri": pa.string()}
)
CONTENT_SCHEMA = pa.schema(
    [
        *list(LISTING_SCHEMA)[:2],
        ("content", pa.string()),
        ("records_before", pa.int64()),
    ]
)

# Files that Hadoop writers create alongside their output: success markers, checksums and uncommitted files.
_HADOOP_METADATA_PATTERN = re.compile(
    r"(?:\A|/)(?:_SUCCESS\Z|\.[^/]*\.crc\Z|_temporary/)"
)
_BATCH_CHARACTERS = 8 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI (unescaped, with ``s3a`` for S3)."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def list_children(uri: str) -> list[str]:
    """List the URIs of a folder's direct children. Return ``[uri]`` for a file and ``[]`` for a missing path."""
    filesystem, path = resolve_filesystem(uri)
    if filesystem.get_file_info(path).is_file:
        return [uri]
    return [
        f"{uri}/{entry.base_name}"
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    ]


def list_below(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files at or under each ``uri``, with paths relative to ``root``."""
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        filesystem, path = resolve_filesystem(uri)
        path_info = filesystem.get_file_info(path)
        entries = (
            [path_info]
            if path_info.is_file
            else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
        rows = [
            {
                "path": file_uri[len(root) + 1 :] or entry.base_name,
                "arrived_at": entry.mtime_ns // 1000,
                "uri": file_uri,
            }
            for entry in entries
            if entry.is_file and (file_uri := uri + entry.path[len(path) :])
        ]
        yield pa.RecordBatch.from_pylist(
            [row for row in rows if not _HADOOP_METADATA_PATTERN.search(row["path"])],
            LISTING_SCHEMA,
        )


def read_listed(
    piece_size: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each listed file as text, either whole or in CSV chunks of about ``piece_size`` characters."""
    rows, batch_chars = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        filesystem, path = resolve_filesystem(file["uri"])
        with io.TextIOWrapper(
            filesystem.open_input_file(path), "utf-8", "replace", newline="\n"
        ) as stream:
            for content, records_before in (
                _iter_chunks(stream, piece_size) if piece_size else [(stream.read(), 0)]
            ):
                rows.append(
                    {**file, "content": content, "records_before": records_before}
                )
                if (batch_chars := batch_chars + len(content)) > _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)
                    rows, batch_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, CONTENT_SCHEMA)


def _iter_chunks(lines: Iterator[str], chunk_size: int) -> Iterator[tuple[str, int]]:
    """Yield ``(chunk, records_before)`` pairs. Each chunk is the file's header followed by complete records."""
    records = _iter_records(lines)
    header = next(records, "")
    chunk = [header]
    chunk_chars = 0
    records_before = 0
    record_count = 0
    for record in records:
        if record.strip(WHITESPACE_CHARS):
            if chunk_chars >= chunk_size:
                yield "".join(chunk), records_before
                chunk = [header]
                chunk_chars = 0
                records_before = record_count
            chunk.append(record)
            chunk_chars = chunk_chars + len(record)
            record_count = record_count + 1
    yield "".join(chunk), records_before


def _iter_records(lines: Iterator[str]) -> Iterator[str]:
    """Yield CSV records, joining the lines of multiline quoted fields. Quoting only begins at the start of a field."""
    match_complete_record, buffered_lines = None, []
    for line in lines:
        line_to_check = f'"{line}' if buffered_lines else line
        if match_complete_record is None:
            delimiter = ";" if ";" in line else ","
            line_to_check = line.removeprefix("\ufeff")
            match_complete_record = re.compile(
                rf'(?:[^"]++|(?<=[^{delimiter}])"|"(?:[^"]++|"")*+")*+'
            ).fullmatch
        buffered_lines.append(line)
        if '"' not in line_to_check or match_complete_record(line_to_check):
            yield "".join(buffered_lines)
            buffered_lines = []
    if buffered_lines:
        yield "".join(buffered_lines)
