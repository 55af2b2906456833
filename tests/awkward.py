"""Small edge-case grid tables for query tests. All values, including corrupt ones, are synthetic.

Values are sampled from short lists so that ties and boundary values are common. Timestamps span a
daylight-saving transition. One hot node accounts for a third of the rows, and one reading is
heavily duplicated.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.rows import write_table
from voltweave.sources.lenient import METER_FIELDS
from voltweave.sources.messages import BODY_FIELDS
from voltweave.sources.tables import TABLE_SCHEMAS

FIRST_DAY = datetime(2024, 2, 5)
LIVE_START = datetime(2024, 3, 9, 23)

KNOWN_NODE_IDS = ["hot", "Hot", "hot ", "Ünï", "NULL", *(f"n{i}" for i in range(9))]
REGIONS = ["North", "North", "NORTH", "North ", 'Sé, "old"', "", "NULL", None]
NODE_TYPES = ["Wind", "Wind", "Gas", "Unrated", "Unlisted", None]
TIMESTAMP_JITTER = [timedelta(microseconds=offset) for offset in (0, 0, 0, 0, 1, -1)]
MALFORMED_VALUES = [
    *(
        "",
        "NULL",
        "null",
        "n/a",
        "NaN",
        "12,5",
        "4.1.7",
        "--",
        "99999999999999",
        "?",
        "TRUE",
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "7.123456",
    ),
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[]",
    '[{"node_id": "n2"}]',
    '"ping"',
    "null",
    '{"node_id": "n2"',
    "{} x",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def node_id(self, *extra_ids):
        return (
            "hot"
            if self.chance(1 / 3)
            else self.pick(*KNOWN_NODE_IDS[:-1], "stranger", *extra_ids)
        )

    def past_time(self):
        day = self.pick(self.random.randrange(42), 33, 34, 34, 41)
        quarter_hour = self.pick(self.random.randrange(96), self.random.randrange(16))
        return (
            FIRST_DAY
            + timedelta(days=day, minutes=15 * quarter_hour)
            + self.pick(*TIMESTAMP_JITTER)
        )

    def node(self, node_id) -> dict:
        return {
            "node_id": node_id,
            "node_name": self.pick("Plain", '"Old" Mill, Øst', " padded ", None),
            "node_type": self.pick(*NODE_TYPES),
            "region": self.pick(*REGIONS),
            "state": "XA",
            "capacity_mw": self.pick(100, 100, 62.5, 1000, 0, -50, None),
            "is_renewable": self.pick(True, True, False, None),
            "commission_year": self.pick(1999, None),
            "maintenance_schedule": "30-day",
            "lat": self.pick(10, 10.05, 10.09, 10.2, None),
            "lon": self.pick(179.98, -179.98),
        }

    def reading(self, reading_id, node_id, timestamp) -> dict:
        baseline = self.pick(10, 10, 15, 15.0001, 20, 12.3455, 5, 0, -10, None)
        consumption = 7.7 if node_id == "n0" else 900 if self.chance(0.03) else baseline
        return {
            "reading_id": reading_id,
            "node_id": node_id,
            "reading_timestamp": None if self.chance(0.04) else timestamp,
            "consumption_mwh": None if node_id == "n1" else consumption,
            "generation_mwh": self.pick(0, 0, 5, 1.005, -5, None),
            "net_flow_mwh": self.pick(10, 5, -5, None),
            "voltage_kv": self.pick(100, 115, 115, 115.001, 130, None),
            "frequency_hz": self.pick(50, 50, 50, 49.8, 50.2, 49.799, 50.201, None),
            "power_factor": self.pick(0.9, 0.75, 1, 0.749, 1.001, None),
            "temperature_c": self.pick(-5, 0, 12.5, None),
            "is_peak_demand": self.pick(True, False, None),
            "outage_flag": self.pick(False, False, False, False, True, True, None),
        }

    def archive(self, count: int) -> list[dict]:
        rows = [
            self.reading(f"r{i}", self.node_id(None), self.past_time())
            for i in range(count)
        ]
        return rows + self.random.sample(rows, count // 10) + rows[:1] * (count // 5)

    def landing(self, count: int) -> list[dict]:
        rows = []
        for i in range(count):
            measured_at = self.past_time()
            reading = self.reading(f"r{i}", self.node_id(), measured_at)
            arrived_at = measured_at + timedelta(
                seconds=self.pick(0, 1, 20, 20.000001, -3, 9000)
            )
            for _ in range(60 if i == 0 else self.pick(1, 1, 1, 2, 3)):
                node_attrs = {
                    "region": self.pick(*REGIONS[::3], None),
                    "node_type": "Wind",
                }
                rows += [
                    {"event_time": arrived_at, **reading, **node_attrs}
                ] * self.pick(1, 1, 1, 2)
                arrived_at += timedelta(hours=1 if i == 0 else self.pick(1, 100))
                if self.chance(0.3):
                    reading = self.reading(f"r{i}", self.node_id(), self.past_time())
        return rows

    def alert(self, alert_id) -> dict:
        raised_at = self.past_time()
        resolved_at = raised_at + timedelta(
            minutes=self.pick(0, 1, 45, 45, 3000, -3000)
        )
        return {
            "alert_id": alert_id,
            "node_id": self.node_id(None),
            "alert_type": self.pick("Outage", "Outage", "outage", "Overvoltage", None),
            "severity": self.pick("Major", None),
            "alert_timestamp": None if self.chance(0.05) else raised_at,
            "resolution_timestamp": self.pick(resolved_at, resolved_at, None),
            "is_resolved": self.pick(True, True, False, None),
            "affected_mw": self.pick(1.25, 40, None),
            "resolution_action": self.pick('Marked "no fault", closed', "Reset", None),
        }

    def text(self, value, damage: float) -> str:
        if self.chance(damage):
            return self.pick(*MALFORMED_VALUES)
        if isinstance(value, datetime):
            return f"{value.isoformat()}Z"
        return "" if value is None else str(value)

    def message(self, message_id: int) -> dict:
        arrived_at = (
            LIVE_START
            + timedelta(minutes=5 * self.random.randrange(60))
            + self.pick(*TIMESTAMP_JITTER)
        )
        measured_at = arrived_at - timedelta(
            seconds=self.pick(0, 0, 20, 20.000001, 300, 200_000, -9000)
        )
        reading = self.reading(
            f"r{self.random.randrange(700)}", self.node_id(None), measured_at
        )
        fields = {
            BODY_FIELDS[name]: self.text(value, 0.02) for name, value in reading.items()
        }
        body = json.dumps(
            dict(self.random.sample(sorted(fields.items()), self.pick(12, 12, 11)))
        )
        return {
            "message_id": message_id,
            "event_time": arrived_at,
            "partition_key": reading["node_id"],
            "body": (
                self.pick("{}", *INVALID_JSON_OBJECTS) if self.chance(0.06) else body
            ),
        }

    def line(self, row: dict, damage: float) -> str:
        fields = [self.text(value, damage) for value in row.values()]
        if self.chance(4 * damage):
            fields = self.pick(
                [], fields[:-1], fields[:7], fields[:6], [*fields, ""], list(row)
            )
        buffer = io.StringIO()
        quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def files(
        self, rows: list[dict], path_prefix: str = "", damage: float = 0.02
    ) -> list[dict]:
        rows_by_file = {
            "a.csv": rows[::2],
            "b 1+1%.csv": rows[1::2],
            "header only.csv": [],
        }
        return [
            {"file_name": path_prefix + name, "line_no": line_no, "line_text": text}
            for name, file_rows in rows_by_file.items()
            for line_no, text in enumerate(
                ["header", *(self.line(row, damage) for row in file_rows)], 1
            )
        ]

    def meter_row(self, reading: dict) -> dict:
        row = {
            **reading,
            "timestamp": reading["reading_timestamp"],
            "outage_duration_min": 0,
        }
        row["outage_flag"] = self.pick(" true ", "TRUE", "False", "?", "")
        return {name: row[name] for name in METER_FIELDS}

    def tables(self) -> dict[str, list[dict]]:
        nodes = [self.node(node_id) for node_id in KNOWN_NODE_IDS]
        nodes[0].update(node_type="Wind", region="North")
        alerts = [self.alert(f"a{i}") for i in range(400)]
        node_updates = [
            self.node(self.pick(*KNOWN_NODE_IDS[5:], "new", None)) for _ in range(20)
        ]
        alert_updates = [
            self.alert(f"a{self.random.randrange(350, 450)}") for _ in range(120)
        ]
        export_rows = [
            {
                **row,
                self.pick(
                    "event_time", "reading_id", "node_id", *["region"] * 20
                ): None,
            }
            for row in self.landing(200)
        ]
        return {
            "grid_nodes": nodes,
            "nominal_voltages": [
                {"node_type": node_type, "nominal_voltage_kv": voltage}
                for node_type, voltage in (
                    ("Wind", 100),
                    ("Gas", 90),
                    ("Unrated", None),
                )
            ],
            "region_capacity": [
                {"region": region, "total_capacity_mw": capacity}
                for region, capacity in (
                    ("North", 150),
                    ("NORTH", 25),
                    ("", 12.5),
                    ("North ", None),
                )
            ],
            "power_readings": self.archive(900),
            "landed_readings": self.landing(600),
            "grid_messages": [self.message(message_id) for message_id in range(800)],
            "alert_history": alerts,
            "reading_lines": self.files(self.archive(300)),
            "meter_lines": self.files(
                [self.meter_row(row) for row in self.archive(300)]
            ),
            "node_lines": self.files(nodes[:4], damage=0)
            + self.files(node_updates, "later/"),
            "alert_lines": self.files(alerts[:20] + alert_updates),
            "export_lines": [
                *self.files(export_rows, "sound/deep/", damage=0),
                *self.files(self.landing(20), "faulty/"),
                *self.files([]),
            ],
        }


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all edge-case tables to ``data_dir`` as Parquet, with rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    for name, rows in generator.tables().items():
        generator.random.shuffle(rows)
        write_table(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
