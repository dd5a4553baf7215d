"""Small input tables covering edge cases: ties, duplicates, nulls, boundary values and corrupt data.

Everything here, including the deliberately corrupted files and messages, is synthetic test data.
"""

import gzip
import json
import math
import random
import re
from datetime import datetime, timedelta

from cellgauge.sources.export_columns import EXPORT_COLUMNS, HEADERS
from tests.support.documents import (
    NAMESPACE,
    MEAS_TYPES_XML,
    block,
    document,
    make_meas_value,
    make_meas_data,
    make_single_block_document,
)
from tests.support.rows import append_part_file

EDGE_CASE_VALUES = [
    *(
        "NIL",
        " NIL ",
        "nil",
        "NULL",
        "null",
        "",
        " ",
        "n/a",
        "12,5",
        "NaN",
        "Infinity",
        "1.5f",
        "0x10",
        ".",
        "-",
        "1e",
    ),
    *(
        "007",
        "+4",
        ".5",
        "-.5",
        "5.",
        "-3.9",
        " 7.5 ",
        "1e2",
        "1E-2",
        "1e999",
        "0",
        "٣",
    ),
    *("2147483647", "2147483647.9", "2147483648", "-2147483648.5", "-2147483649"),
]
UNPARSEABLE_TIMESTAMPS = [
    *(
        None,
        "",
        "2025-03-09",
        "2025-03-09T10:00:00",
        "2025-03-09 10:00:00Z",
        "2025-02-30T10:00:00Z",
    ),
    *(
        "2025-03-09T24:00:00Z",
        "2025-03-09T10:00:00+0100",
        " 2025-03-09T10:00:00Z",
        "2025-03-09T10:00:00Z\n",
    ),
]
INVALID_REPORT_TIMES = [
    None,
    "",
    "3-9-2025 10:00",
    "02-30-2025 10:00",
    "03-09-2025 24:00",
    "03-09-2025 10:00 DST",
]
STATIONS = ["METROHUB_100001", "Zéphyr, east", "zéphyr ", "N/A"]
BASE_TIME = datetime(2025, 3, 11)


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    """Write all input tables, each as a directory with two part files."""
    rng = random.Random(seed)
    xml_docs = build_edge_case_documents()
    tables = {
        "network_xml_files": _deliveries(rng, xml_docs, ".xml"),
        "hardware_xml_files": _deliveries(rng, xml_docs, ".xml"),
        "gzip_xml_files": _deliveries(rng, _build_archives(xml_docs), ".gz"),
        "lte_csv_files": _deliveries(rng, _generate_csv_exports(rng), ".csv"),
        "staged_json_files": [
            row | {"feed": rng.choice(["network", "gzip", "hardware"] * 5 + ["other"])}
            for row in _deliveries(rng, _build_staged_payloads() * 4, ".json")
        ],
        "topic_messages": _generate_messages(rng),
        "radio_counters": _generate_radio_counters(rng),
        "hardware_counters": _generate_hardware_counters(rng),
        "cell_kpis": _generate_cell_rows(rng),
        "alert_rules": _build_rules(),
    }
    tables["backup_files"], tables["done_files"] = _generate_prior_run_state(
        rng, tables
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_part_file(data_dir, name, rows[::2])
        append_part_file(data_dir, name, rows[1::2])
    return str(data_dir)


def build_edge_case_documents() -> list[str]:
    base_xml = document()
    edge_case_types = f'{MEAS_TYPES_XML}<measType p="2">Erab.Setup.Att</measType><measType p="4"/><measType p="">Blank</measType>'
    edge_case_results = '<r p="2">1</r><r p="2">2</r><r p="3">3</r><r p="4"/><r>5</r><r p="">6</r><r p="None">7</r>'
    return [
        *[base_xml] * 6,
        "\ufeff" + base_xml,
        '<?xml version="1.0" encoding="ISO-8859-1"?>'
        + make_single_block_document(
            objects=make_meas_value(ldn="eNB=é,Note=a &amp; b")
        ),
        re.sub("<(/?)", r"<\1m:", base_xml).replace("xmlns", "xmlns:m"),
        base_xml.replace("measCollecFile", "otherRoot"),
        make_single_block_document(
            objects=make_meas_value(
                "".join(f'<r p="1">{value}</r>' for value in EDGE_CASE_VALUES)
            )
        ),
        make_single_block_document(
            objects=make_meas_value(
                '<r p="1"><![CDATA[12]]></r><r p="2">1<!-- cut -->2</r><suspect>true</suspect>'
            )
        ),
        make_single_block_document(
            objects=make_meas_value('<r p="1">1</r><r xmlns="urn:other" p="2">2</r>')
        ),
        make_single_block_document(
            types=edge_case_types, objects=make_meas_value(edge_case_results)
        ),
        make_single_block_document(
            types="<measType>Unplaced</measType>",
            objects=make_meas_value(edge_case_results),
        ),
        make_single_block_document(types="", job="<job/>", period="<granPeriod/>"),
        make_single_block_document(
            objects="".join(
                make_meas_value(ldn=ldn) for ldn in (None, "", "=", "a=b=c,d", "x,y=1")
            )
        ),
        make_single_block_document(objects=make_meas_value(ldn="chassis")),
        make_single_block_document(objects=make_meas_value("", ldn="chassis")),
        make_single_block_document(objects=""),
        document(make_meas_data(block(period="") + block(job=""))),
        document(
            make_meas_data(
                block(objects=make_meas_value(ldn="chassis")) + block(period="")
            )
        ),
        document(
            make_meas_data(element="")
            + make_meas_data(block() * 2, '<managedElement localDn="ME=2"/>')
            + make_meas_data()
        ),
        document(make_meas_data(element="<managedElement/>") + make_meas_data()),
        document(""),
        document(begin="2025-03-09T09:00:00Z").replace(">12<", ">40<"),
        document(begin="yesterday"),
        document(header="<fileHeader><measCollec/></fileHeader>"),
        document(header="<fileHeader/>"),
        document(header='<fileHeader xmlns=""><measCollec/></fileHeader>'),
        document(namespace="urn:other"),
        base_xml.replace(f' xmlns="{NAMESPACE}"', ""),
        *(
            "",
            " ",
            "no markup",
            base_xml[:-9],
            base_xml + "tail",
            base_xml + base_xml,
            base_xml.replace("<job", "<x:job"),
        ),
    ]


def _build_archives(texts: list[str]) -> list[bytes]:
    def compress(content: bytes) -> bytes:
        return gzip.compress(content, mtime=0)

    xml_bytes = document().encode()
    archive = compress(xml_bytes)
    corrupt_archives = [
        b"",
        xml_bytes,
        archive[:1],
        archive[:30],
        archive[:-3],
        archive[:-8] + bytes(4) + archive[-4:],
        archive + b"tail",
    ]
    valid_archives = [
        compress(xml_bytes[:50]) + compress(xml_bytes[50:]),
        compress(b"\xff\xfe\x00"),
    ]
    return (
        [compress(text.encode()) for text in texts] + corrupt_archives + valid_archives
    )


def _deliveries(rng: random.Random, bodies: list, suffix: str) -> list[dict]:
    stems = [
        "a",
        "a",
        "a",
        "a_1",
        "a_2",
        "a_1_1",
        "a_01",
        "b.xml",
        "b.xml_1",
        "c.gz.retry",
        "é (copy)",
        "",
    ]
    suffixes = [suffix] * len(bodies) + [
        suffix.upper(),
        f"{suffix}.tmp",
        suffix,
        suffix,
    ]
    delays = [timedelta(seconds=seconds) for seconds in (0, 0.5, 59, 60, 900)]
    arrival_times = [
        datetime(2025, 3, day, 5, 30) + delay for day in (7, 9, 11) for delay in delays
    ]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(stems) + extension,
            "arrived_at": rng.choice(arrival_times),
            "body": body,
        }
        for file_id, (body, extension) in enumerate(
            zip(bodies + rng.sample(bodies, 4), suffixes), start=1
        )
    ]


def _generate_prior_run_state(
    rng: random.Random, tables: dict
) -> tuple[list[dict], list[dict]]:
    backups, done_files = [], []
    for table in [name for name in tables if name.endswith("_files")]:
        for row in rng.choices(tables[table], k=3 if "gzip" in table else 25):
            folder = (
                f"{row['feed']}_json" if "feed" in row else table.removesuffix("_files")
            )
            timestamp_prefix = rng.choice(
                ["20250301_101500_"] * 3
                + ["20250302_000000_", "2025_1_", "20250301_101500_x_"]
            )
            prefix = (
                ""
                if "gzip_xml" in table
                else f"backup_{timestamp_prefix}" if "feed" in row else timestamp_prefix
            )
            body = (
                row["body"] if isinstance(row["body"], bytes) else row["body"].encode()
            )
            entry = {"folder": folder, "stored_at": BASE_TIME}
            body = body.replace(b"Cell", b"C\xe9ll") if rng.random() < 0.1 else body
            backups.append(
                entry
                | {
                    "backup_id": len(backups),
                    "stored_name": prefix + row["file_name"],
                    "body": body,
                }
            )
            if rng.random() < 0.25:
                prefix = (
                    rng.choice([f"processed_{timestamp_prefix}"] * 3 + [""])
                    if "feed" in row
                    else ""
                )
                done_files.append(
                    entry
                    | {
                        "entry_id": len(done_files),
                        "stored_name": prefix + row["file_name"],
                    }
                )
    return backups, done_files


def _build_staged_payloads() -> list[str]:
    record = {
        "measInfoId": "A",
        "beginTime": "x",
        "nodeid": "7",
        "localDn": "ME=é",
        "kpiName": "K",
        "sourceFile": "a",
    }
    json_values = (
        "0",
        "-3.9",
        "12345678.5",
        "0.00000001",
        "1e2",
        "1.0E10",
        "2147483648",
        "null",
        "true",
        "[1]",
        '{"a":1}',
    )
    return [
        json.dumps(
            [
                record | {"kpiValue": value, "kpiName": value}
                for value in EDGE_CASE_VALUES
            ],
            indent=2,
        ),
        "[" + ",".join(f'{{"kpiValue": {value}}}' for value in json_values) + "]",
        '[{}, {"KPINAME": "wrong case", "extra": [1]}, {"kpiName": "first", "kpiName": "last", "jobId": null}]',
        *(
            "",
            "[]",
            " [ {} ] \n",
            "{}",
            "[1]",
            "[{}, null]",
            '[{}, ""]',
            "[[{}]]",
            "[{},]",
            "[{}] tail",
            "[{}][{}]",
        ),
        json.dumps([record, record])[:-30],
        "[{'kpiName': 'single quotes'}]",
    ]


def _generate_iso_timestamp(rng: random.Random, timestamp: datetime) -> str | None:
    if rng.random() < 0.02:
        return rng.choice(UNPARSEABLE_TIMESTAMPS)
    offset_minutes, zone = rng.choice(
        [(0, "Z"), (0, ".000Z"), (60, "+01:00"), (-210, "-03:30"), (345, "+05:45")]
    )
    return (timestamp + timedelta(minutes=offset_minutes)).isoformat() + (
        ".25Z" if rng.random() < 0.01 and not offset_minutes else zone
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    invalid_payloads = [None, "", "42", "null", '"text"', "[]", "[{}]", '{"kpiId":"1"']
    invalid_payloads += ['{"kpiId":"1"} x', "{}{}", "{'a':1}", "{},{}"]
    edge_case_payloads = [
        *(
            "{}",
            " { }\n",
            '{"kafka_topic":"own"}',
            '{"kafka_topic":1,"a.b [c]":"1"}',
            '{"KPIID":"1","":null}',
        ),
        *(
            '{"kpiValue":"5","a":[1],"b":{"c":1,"c":2}}',
            '{"kpiValue":true,"a":"[1]","b":"q\\"\\\\"}',
        ),
        '{"a":1,"a":"x"}',
    ]
    topics = ["xmlt_fast", "xmlt", "csv", "xmlhard", "CSV"]
    messages = [
        (topic, value)
        for topic in topics
        for value in invalid_payloads + edge_case_payloads
    ]
    for _ in range(500):
        event_time = datetime(2025, 3, 9, 11) + timedelta(
            minutes=15 * rng.randrange(200)
        )
        fields = {
            "beginTime": _generate_iso_timestamp(rng, event_time),
            "endTime": _generate_iso_timestamp(rng, event_time),
            "Time": _generate_iso_timestamp(rng, event_time + timedelta(hours=1)),
            "nodeid": rng.choice(["1", "2", ""]),
            "localDn": f"ME={rng.choice(STATIONS)}",
            "measObjLdn": rng.choice(["eNB=1,Cell=1", "Slot=1"]),
            "kpiName": rng.choice(
                ["Cpu.Load.Pct", "Cpu.Load.Pct", "cpu.load.pct", "Prb.Dl.Pct"]
            ),
            HEADERS["enodeb_name"]: rng.choice(STATIONS),
        }
        for name in (
            "kpiValue",
            HEADERS["dl_gb"],
            HEADERS["ul_gb"],
            HEADERS["congested_rate"],
        ):
            fields[name] = rng.choice(
                [
                    rng.randrange(100),
                    rng.uniform(-5, 100),
                    rng.uniform(0, 1e-7),
                    "7",
                    None,
                ]
            )
        messages.append(
            (
                rng.choice(topics),
                json.dumps({k: v for k, v in fields.items() if rng.random() > 0.03}),
            )
        )
    return [
        {
            "topic": topic,
            "msg_offset": offset,
            "sent_at": BASE_TIME
            + timedelta(
                minutes=10 * rng.randrange(-50, 50), microseconds=rng.choice([0, 0, 1])
            ),
            "msg_key": rng.choice([None, "1"]),
            "msg_value": value,
        }
        for offset, (topic, value) in enumerate(messages + rng.sample(messages, 60))
    ]


def _simulate_ingestion(
    rng: random.Random,
    reports: list[tuple[datetime, dict]],
    id_column: str,
    correction_values: dict,
) -> list[dict]:
    """Simulate report ingestion with late arrivals, corrections and replayed duplicates."""
    rows = []
    for event_time, report in reports:
        arrived_at = event_time + timedelta(
            minutes=rng.choice([20] * 12 + [-5, 30, 30.01, 50, 80, 95, 200, 2000])
        )
        rows.append(report | {id_column: len(rows), "arrived_at": arrived_at})
        if rng.random() < 0.1:
            changes = {
                name: rng.choice(values) for name, values in correction_values.items()
            }
            corrected_at = arrived_at + timedelta(hours=rng.randrange(3))
            rows.append(
                report | changes | {id_column: len(rows), "arrived_at": corrected_at}
            )
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_counter_rows(
    rng: random.Random, series: list[dict], generate_value
) -> list[dict]:
    reports = []
    for series_key in series:
        minutes = rng.choice([5, 15, 15])
        recent_times = [
            BASE_TIME + timedelta(minutes=minutes * step)
            for step in range(-30, 12)
            if rng.random() > 0.08
        ]
        sparse_times = [datetime(2025, 3, day, 5, 45) for day in (3, 4, 6, 8)]
        sparse_times += [datetime(2025, 3, 6, 5), datetime(2000, 1, 1)]
        for event_time in recent_times + sparse_times:
            record = series_key | {
                "meas_info_id": "A",
                "kpi_id": rng.choice("112"),
                "gran_period": rng.choice(
                    ["PT900S"] * 20 + ["PT15M", "PT99999999999S", "PT900S\n", "PT007S"]
                ),
                "begin_time": _generate_iso_timestamp(rng, event_time),
                "end_time": _generate_iso_timestamp(
                    rng,
                    event_time
                    + timedelta(minutes=rng.choice([minutes] * 150 + [0, -15, 2000])),
                ),
                "kpi_value": (
                    rng.choice(EDGE_CASE_VALUES)
                    if rng.random() < 0.06
                    else str(generate_value(series_key, event_time))
                ),
            }
            record = {
                name: rng.choice([None, ""]) if rng.random() < 0.01 else text
                for name, text in record.items()
            }
            source_metadata = {
                "feed": rng.choice(["network", "gzip"]),
                "source_file": f"{event_time:%d%H}.xml",
            }
            reports.append((event_time, record | source_metadata))
    return _simulate_ingestion(
        rng, reports, "record_id", {"kpi_value": [*EDGE_CASE_VALUES, "85", "75", "65"]}
    )


def _generate_radio_counters(rng: random.Random) -> list[dict]:
    nodes = ["1", "2", "3", "10", "4", "5"]
    series = [
        {"node_id": node, "meas_obj_ldn": f"eNB={node},{cell}", "kpi_name": name}
        for node in nodes[:3]
        for cell in ("Cell=1", " Cell=2,,")
        for name in ("Rrc.Setup.Att", "Prb.Dl.Pct", "UNKNOWN_3", "Flat")
    ] + [
        {
            "node_id": node,
            "meas_obj_ldn": f"eNB={node},Cell=1,Peer={peer},Peer=0",
            "kpi_name": name,
        }
        for node, peer in [
            *zip(nodes, nodes[1:]),
            ("2", "1"),
            ("1", "1"),
            ("1", ""),
            ("7", "8"),
        ]
        for name in ("Ho.Out.Att", "Ho.Out.Succ")
    ]

    def generate_value(series_key: dict, _: datetime) -> float:
        if series_key["kpi_name"] == "Ho.Out.Succ":
            return 10**11 if series_key["node_id"] == "10" else 10
        return {"Flat": 0.1, "Ho.Out.Att": 10**10}.get(
            series_key["kpi_name"]
        ) or rng.choice([0, 85, 86, 90.5, 99])

    return _generate_counter_rows(rng, series, generate_value)


def _generate_hardware_counters(rng: random.Random) -> list[dict]:
    kpi_names = (
        "Cpu.Load.Pct",
        "Cpu.Peak.Pct",
        "Mem.Used.Pct",
        "Board.Temp.C",
        "Icmp.Errors",
        "Icmp.Msgs.Total",
    )
    series = [
        {"local_dn": element, "meas_obj_ldn": board, "kpi_name": name}
        for element in (f"ME={STATIONS[0]}", f"ME={STATIONS[1]}", STATIONS[2])
        for board in ("Slot=1", "chassis")
        for name in kpi_names
    ]

    def generate_value(series_key: dict, event_time: datetime) -> float:
        hours = (event_time - BASE_TIME).total_seconds() / 3600
        if series_key["kpi_name"] == "Mem.Used.Pct":
            return round(
                90 + hours * (3 if series_key["meas_obj_ldn"] == "chassis" else -0.1), 2
            )
        if series_key["kpi_name"] == "Icmp.Msgs.Total":
            return int(hours % 3 * 1000)
        return rng.choice([60, 69.9, 70, 75, 80, 80.1, 90, 97])

    return _generate_counter_rows(rng, series, generate_value)


def _generate_cell_report(rng: random.Random, cell: int, event_time: datetime) -> dict:
    coordinates = [(0.0, 0.0), (-46.5, 179.995), (-46.5, -179.995), (-46.51, -179.99)]
    coordinates += [(90.0, 5.0), (89.995, -60.0), (999.0, 1)]
    report = {
        column.name: (
            rng.randrange(60) if column.type == "int" else round(rng.uniform(0, 100), 2)
        )
        for column in EXPORT_COLUMNS[13:]
    }
    is_sleeping_cell = rng.random() < 0.08 or (cell == 2 and event_time.day in (8, 9))
    report |= {
        "report_time": f"{event_time:%m-%d-%Y %H}:{rng.choice(['00'] * 30 + ['17'])}",
        "enodeb_name": STATIONS[cell % 4],
        "cell_name": ["a", "A", "a ", "é", "N/A", "", "z"][cell],
        "frequency_band": rng.choice(["L800"] * 30 + ["L1800", "N/A"]),
        "dl_earfcn": 6275,
        "dl_bandwidth": 20 if event_time.day == 7 else 10,
        "txrx_mode": "2T2R",
        "integrity": "100%",
        "latitude": coordinates[cell][0],
        "longitude": coordinates[cell][1],
        "rrc_users": 0 if is_sleeping_cell else rng.randrange(40),
        "total_gb": (
            0.0
            if is_sleeping_cell
            else round(3 + 2 * math.sin(event_time.hour / 4 + cell) + rng.random(), 1)
        ),
        "congested_rate": rng.choice([0.0, 19.99, 20.0, 20.0, 35.5, 120.0]),
    }
    edge_cases_by_type = {
        "string": [None],
        "int": [None, -1, 2**31 - 1],
        "double": [None, math.nan, math.inf, -math.inf, -1.0],
    }
    for column in EXPORT_COLUMNS:
        if rng.random() < 0.02:
            report[column.name] = rng.choice(
                INVALID_REPORT_TIMES
                if column.header == "Time"
                else edge_cases_by_type[column.type]
            )
    return report


def _generate_cell_rows(rng: random.Random) -> list[dict]:
    hours = [BASE_TIME + timedelta(hours=hour) for hour in range(-9 * 24, 30)]
    reports = [
        (hour, _generate_cell_report(rng, cell, hour))
        for cell in range(7)
        for hour in hours
        if rng.random() > cell / 9
    ]
    minimal_row = {
        "arrived_at": datetime(2025, 3, 11, 5, 30),
        "cell_name": "t",
        "report_time": "03-11-2025 04:00",
    }
    correction_values = {
        "total_gb": [None, 0.0, 4.0],
        "congested_rate": [math.nan, 5.0, 50.0],
    }
    return [
        minimal_row | {"row_id": -1},
        *_simulate_ingestion(rng, reports, "row_id", correction_values),
    ]


def _generate_csv_exports(rng: random.Random) -> list[str]:
    def generate_field(value) -> str:
        text = (
            rng.choice([*EDGE_CASE_VALUES, 'say "x", twice'])
            if rng.random() < 0.04
            else "" if value is None else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.002
            else text
        )

    def generate_line() -> str:
        report = _generate_cell_report(
            rng,
            rng.randrange(7),
            datetime(2025, 3, rng.choice([9, 11, 14]), rng.randrange(4)),
        )
        fields = [
            generate_field(report.get(column.name)) for column in EXPORT_COLUMNS
        ] + ["", "extra"]
        return ",".join(fields[: rng.choice([67] * 12 + [1, 20, 66, 68, 69])])

    header = ",".join(HEADERS.values())
    headers = [header] * 6 + [
        "\ufeff" + header,
        "\n \n" + header,
        header + ",",
        header[:300],
        header.lower(),
        generate_line(),
    ]
    files = [
        rng.choice(["\n", "\r\n", "\n\n"]).join(
            [first_line, *(generate_line() for _ in range(12)), ""]
        )
        for first_line in headers
    ]
    return [
        *files,
        "",
        "\r\n",
        header,
        f'"Time"{header[4:]}\n03-09-2025 01:00,"cut, in quotes',
    ]


def _build_rules() -> list[dict]:
    rules = [
        ("Cpu.Load.Pct", None, ">", 70.0, 2, True),
        ("Cpu.Load.Pct", None, ">", 70.0, 1, True),
        ("Cpu.Load.Pct", f"ME={STATIONS[0]}", "<", 90.0, 3, True),
        ("Cpu.Load.Pct", None, ">=", 0.0, 1, True),
        ("Cpu.Peak.Pct", None, ">", 0.0, 1, False),
        ("Prb.Dl.Pct", "2", ">", 0.0, 0, True),
        ("Flat", None, "<", 1.0, 1, True),
        ("", None, ">", 0.0, 1, True),
    ]
    columns = (
        "kpi_name",
        "applies_to",
        "comparator",
        "threshold",
        "min_periods",
        "is_enabled",
    )
    return [
        dict(zip(columns, rule), rule_id=rule_id, severity="major")
        for rule_id, rule in enumerate(rules)
    ]
