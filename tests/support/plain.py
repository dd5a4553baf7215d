"""Pure-Python reference implementation of the ingestion rules, applied per file to verify the Spark jobs."""

import csv
import gzip
import io
import json
import math
import re
import zlib
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from cellgauge.feeds import RECORD_FIELDS, Feed
from cellgauge.sources.export_columns import EXPORT_COLUMNS
from tests.support.documents import NAMESPACE
from tests.support.rows import read_table_rows


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(values) -> float | None:
    values = [value for value in values if value is not None]
    return float(sum(values)) if values else None


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def int32_or_none(value: int) -> int | None:
    return value if -(2**31) <= value < 2**31 else None


def parse_numeric_value(text: str | None, as_integer: bool = False):
    if text == "NIL":
        return 0
    if as_integer and number(text) is not None:
        return None if "e" in text.lower() else int32_or_none(int(Decimal(text)))
    return number(text)


def parse_iso_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def report_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%m-%d-%Y %H:%M")
    except ValueError:
        return None
    return timestamp if f"{timestamp:%m-%d-%Y %H:%M}" == text else None


def to_date(timestamp: datetime | None):
    return timestamp and timestamp.date()


def gunzip(body: bytes) -> bytes | None:
    try:
        return gzip.GzipFile(fileobj=io.BytesIO(body)).read()
    except (OSError, EOFError, zlib.error):
        return None


def xml_name(name: str) -> str:
    return (
        name.removesuffix(".gz")
        if name.endswith(".xml.gz")
        else ".xml".join(name.split(".gz"))
    )


def parse_xml_root(content: str | bytes):
    try:
        return minidom.parseString(content).documentElement
    except ExpatError:
        return None


def below(node, path: str, namespace: str | None = NAMESPACE) -> list:
    """Return the elements at a relative path of local names. A namespace of None matches any namespace."""
    matches = [node]
    for name in path.split("/"):
        matches = [
            child
            for parent in matches
            for child in parent.childNodes
            if child.localName == name
        ]
        matches = [
            child for child in matches if namespace in (None, child.namespaceURI)
        ]
    return matches


def get_attribute(nodes: list, name: str) -> str | None:
    return (
        nodes[0].getAttribute(name) if nodes and nodes[0].hasAttribute(name) else None
    )


def get_node_text(node) -> str:
    return "".join(
        child.data for child in node.childNodes if isinstance(child, minidom.Text)
    )


def judge(file: dict, feed: Feed) -> tuple[str, list[dict]]:
    """Validate a measurement file and return its status and records (empty unless accepted)."""
    if not file["file_name"].endswith(feed.suffix):
        return "ignored", []
    content = gunzip(file["body"]) if feed.packed else file["body"]
    if content is None or (root := parse_xml_root(content)) is None:
        return "gzip" if content is None else "parse", []
    blocks = below(root, "measData/measInfo")
    ldns = [
        get_attribute([node], "measObjLdn")
        for node in below(root, "measData/measInfo/measValue")
    ]
    validation_errors = {
        "header": not below(root, "fileHeader/measCollec"),
        "job": not all(below(node, "job") for node in blocks),
        "granPeriod": not all(below(node, "granPeriod") for node in blocks),
        "ldn": feed.name != "hardware" and any(ldn and "=" not in ldn for ldn in ldns),
    }
    if any(validation_errors.values()):
        return (
            next(reason for reason, failed in validation_errors.items() if failed),
            [],
        )
    source_file = xml_name(file["file_name"]) if feed.packed else file["file_name"]
    results = below(root, "measData/measInfo/measValue/r")
    return "accepted", [
        _build_record(root, result, feed) | {"source_file": source_file}
        for result in results
    ]


def _build_record(root, result, feed: Feed) -> dict:
    """Build a flat record from one result element and its ancestors."""
    meas_info = result.parentNode.parentNode
    kpi_id = get_attribute([result], "p")
    ldn = get_attribute([result.parentNode], "measObjLdn")
    meas_types = [
        node
        for node in below(meas_info, "measType")
        if get_attribute([node], "p") == kpi_id
    ]
    is_hardware = feed.name == "hardware"
    return {
        "meas_info_id": get_attribute([meas_info], "measInfoId"),
        "job_id": get_attribute(below(meas_info, "job"), "jobId"),
        "gran_period": get_attribute(below(meas_info, "granPeriod"), "duration"),
        "begin_time": get_attribute(below(root, "fileHeader/measCollec"), "beginTime"),
        "end_time": get_attribute(below(meas_info, "granPeriod"), "endTime"),
        "meas_obj_ldn": ldn,
        "node_id": (
            re.split("[,=]", ldn.partition("=")[2])[0]
            if ldn and not is_hardware
            else None
        ),
        "local_dn": (
            get_attribute(below(root, "measData/managedElement"), "localDn")
            if is_hardware
            else None
        ),
        "kpi_id": kpi_id,
        "kpi_name": (
            (get_node_text(meas_types[-1]) or None)
            if meas_types
            else f"UNKNOWN_{kpi_id}"
        ),
        "kpi_value": (
            "0"
            if get_node_text(result) in ("", "NIL", "NULL")
            else get_node_text(result)
        ),
    }


def read_xml_records(data_dir: str, feed: Feed) -> list[dict]:
    """Return the records from a feed's accepted files, each with its source metadata."""
    return [
        {
            "feed": feed.name,
            "file_id": file["file_id"],
            "arrived_at": file["arrived_at"],
            "record_no": record_no,
        }
        | record
        for file in read_table_rows(data_dir, feed.table)
        for record_no, record in enumerate(judge(file, feed)[1], start=1)
    ]


def parse_strict_json(text: str | None, **options):
    """Parse a JSON string, returning None if it is missing or invalid."""
    try:
        return json.loads(text or "", parse_constant=int, **options)
    except ValueError:
        return None


def read_staged_records(data_dir: str, feed: Feed) -> list[dict]:
    records = []
    for file in read_table_rows(data_dir, "staged_json_files"):
        content = parse_strict_json(file["body"], parse_float=str, parse_int=str)
        is_valid = isinstance(content, list) and all(
            isinstance(item, dict) for item in content
        )
        if (
            is_valid
            and file["feed"] == feed.name
            and file["file_name"].endswith(".json")
        ):
            records += [
                {column: item.get(field) for column, field in RECORD_FIELDS.items()}
                for item in content
            ]
    return records


def published(record: dict, feed: Feed) -> dict:
    """Return the expected topic and message fields for a string-valued record."""
    excluded_columns = {
        "network": ["local_dn"],
        "gzip": ["local_dn", "node_id"],
        "hardware": ["node_id"],
    }[feed.name]
    payload = {
        column: record[column]
        for column in RECORD_FIELDS
        if column not in excluded_columns
    }
    return (
        {"topic": feed.topic}
        | payload
        | {
            "kpi_value": parse_numeric_value(
                str(record["kpi_value"]), feed.name == "gzip"
            )
        }
    )


def parse_csv_lines(body: str) -> list[list[str]]:
    return [
        next(csv.reader([line]))
        for line in re.split("\r?\n", body.removeprefix("\ufeff"))
        if line.strip()
    ]


def read_csv_exports(data_dir: str) -> list[dict]:
    return [
        file
        for file in read_table_rows(data_dir, "lte_csv_files")
        if file["file_name"].endswith(".csv")
    ]


def cast_field(text: str, data_type: str):
    if data_type == "int":
        return int32_or_none(int(text)) if re.fullmatch("[+-]?[0-9]+", text) else None
    return number(text) if data_type == "double" else text or None


def clean_export_row(row: dict) -> dict:
    """Return the 66 cleaned columns of a typed export row."""
    defaults = {
        "enodeb_name": "N/A",
        "cell_name": "N/A",
        "latitude": 999.0,
        "longitude": 999.0,
    }
    result = {}
    for name, data_type, _ in EXPORT_COLUMNS:
        value = row.get(name)
        is_missing = value is None or (
            data_type == "double" and not math.isfinite(value)
        )
        result[name] = (
            defaults.get(name, None if data_type == "string" else 0)
            if is_missing
            else value
        )
    del result["integrity"]
    return result | {"report_time": report_time(result["report_time"])}


def read_cleaned_export_rows(data_dir: str) -> list[tuple[datetime, dict]]:
    """Return (arrival time, cleaned row) pairs in arrival order, so corrections follow the original rows."""
    return [
        (
            file["arrived_at"],
            clean_export_row(
                {
                    c.name: cast_field(text, c.type)
                    for c, text in zip(EXPORT_COLUMNS, fields)
                }
            ),
        )
        for file in sorted(
            read_csv_exports(data_dir),
            key=lambda file: (file["arrived_at"], file["file_id"]),
        )
        for fields in parse_csv_lines(file["body"])[1:]
    ]


def assign_counter_names(archives: list[dict], used_names: set[str]) -> list[dict]:
    """Assign each archive a unique backup name, resolving collisions with the lowest free numeric suffix."""
    used_names, assignments = set(used_names), []
    for file in sorted(
        archives, key=lambda file: (file["arrived_at"], file["file_id"])
    ):
        file_name = file["file_name"]
        candidates = [
            file_name,
            *(
                f"{file_name.removesuffix('.gz')}_{n}.gz"
                for n in range(1, len(used_names) + 1)
            ),
        ]
        counter, name = next(
            (n, name) for n, name in enumerate(candidates) if name not in used_names
        )
        used_names.add(name)
        assignments.append(
            {
                "file_id": file["file_id"],
                "file_name": file_name,
                "backup_name": name,
                "name_counter": counter,
            }
        )
    return assignments
