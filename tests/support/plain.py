"""Pure-Python reference implementations of the text parsing rules, independent of the library."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq

NULL_MARKERS = {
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
}


def table(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def entities(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    return [row for row in table(data_dir, "wh_entity") if row.table_name == table_name]


def get_max_id(rows) -> int:
    return max((row.id for row in rows), default=0)


def strip(text: str | None) -> str | None:
    return text and text.strip()


def number(text: str | None) -> float | None:
    if text is None or not set(text.strip()) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def integer(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def normalize_timestamp(text: str | None) -> str | None:
    formats = (
        "0000-00-00 00:00:00",
        "0000-00-00 00:00:00+0000",
        "0000-00-00 00:00:00-0000",
        "0000-00-00T00:00:00Z",
    )
    if text is None or re.sub("[0-9]", "0", text) not in formats:
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return f"{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%d %H:%M:%S}"


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text character by character and return the header followed by the records."""
    text = text.removeprefix("\ufeff")
    delimiter = ";" if ";" in text.partition("\n")[0] else ","
    lines, fields, start, state = [], [""], 0, "start"
    for index, character in enumerate(text):
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == delimiter:
            fields.append("")
            state = "start"
        elif character == "\n":
            lines.append((text[start:index], fields))
            fields, start, state = [""], index + 1, "start"
        elif text[index : index + 2] != "\r\n":
            fields[-1] += character
            state = "plain"
    if text:
        lines.append((text[start:], fields))
    return [
        fields
        for index, (line, fields) in enumerate(lines)
        if index == 0 or line.strip()
    ]


@dataclass
class CsvFile:
    """A parsed CSV file. ``records`` maps each well-formed record's number to its null-padded cells."""

    path: str
    header: list[str]
    records: dict[int, list[str | None]]
    malformed: int

    @classmethod
    def read(cls, path: str, text: str) -> CsvFile:
        header, *rows = parse_csv(text) or [[]]
        records = {
            record_no: [None if field in NULL_MARKERS else field for field in fields]
            + [None] * (len(header) - len(fields))
            for record_no, fields in enumerate(rows, 1)
            if len(fields) <= len(header)
        }
        return cls(path, header, records, len(rows) - len(records))

    @property
    def names(self) -> list[str]:
        return [name or f"Unnamed: {index}" for index, name in enumerate(self.header)]

    def dicts(self) -> Iterator[tuple[int, dict[str, str | None]]]:
        for record_no, cells in self.records.items():
            yield record_no, dict(reversed(list(zip(self.header, cells))))


def read_csv_files(
    data_dir: str, path_regex: str, table_name: str = "result_files"
) -> list[CsvFile]:
    files = sorted(table(data_dir, table_name), key=lambda file: file.path)
    return [
        CsvFile.read(file.path, file.content)
        for file in files
        if re.fullmatch(path_regex, file.path, re.S)
    ]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def configs(data_dir: str) -> dict[str, dict]:
    """Return the parsed configs by run ID, skipping any that are not valid JSON objects."""
    configs_by_run = {}
    for file in table(data_dir, "result_files"):
        if match := re.fullmatch(r"bias/([^/]*)/config\.json", file.path):
            try:
                configs_by_run[match[1]] = json.loads(
                    file.content, parse_constant=_reject_json_constant
                )
            except ValueError:
                continue
    return {
        run_id: config
        for run_id, config in configs_by_run.items()
        if isinstance(config, dict)
    }


class IdAllocator:
    """Map each key to its lowest existing ID, allocating the next sequential ID for new keys."""

    def __init__(self, rows=(), key=None):
        self.next = get_max_id(rows) + 1
        self.known = {key(row): row.id for row in sorted(rows, key=lambda row: -row.id)}

    def __call__(self, key) -> int:
        if key not in self.known:
            self.known[key], self.next = self.next, self.next + 1
        return self.known[key]
