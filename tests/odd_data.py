"""Generate small source tables covering the edge cases the schemas allow.

All data is synthetic, including the people, addresses and deliberately malformed text. Values are sampled from
small pools, so ties, duplicates and nulls are common. One placeholder ID is a hot key with a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.sources.tables import RECORD_FIELDS, SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "customer": "c_custkey bigint, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double",
}

EMPLOYEE_IDS = [f"E{number}" for number in range(54)] + [
    "e1",
    " E1",
    "E1 ",
    "Ü5",
    "～1",
    "\U0001d4b31",
]
SKEWED_EMPLOYEE_IDS = EMPLOYEE_IDS + ["W000000000"] * (len(EMPLOYEE_IDS) // 2)
EMAILS = [
    None,
    "",
    " ",
    "ann@x.example",
    " Ann@X.example",
    "anna@x.example",
    "änn@x.example",
    "_dbt_null_",
    "a@@x",
]
DEPARTMENTS = ["sales"] * 5 + ["legal, risk", "café", "unknown", "Sales", "it"]
REGIONS = ["north"] * 4 + ["far_east", "North", "süd"]
SALARIES = [
    None,
    *map(
        Decimal,
        [
            "-5",
            "0",
            "0.000001",
            "25000",
            "49999.999999",
            "50000",
            "50100",
            "51000",
            "9e9",
        ],
    ),
]
HIRE_DATES = [
    None,
    *map(
        date.fromisoformat,
        ["1970-01-01", "2024-02-29", "2025-12-31", "2026-01-07", "2026-01-08"],
    ),
]
FLAGS = [True] * 6 + [False, False, None]
RUN_DATES = [date(2025, 12, 28), date(2025, 12, 31), date(2026, 1, 2), date(2026, 1, 6)]

PARSEABLE_TIMESTAMPS = [
    None,
    *(f"2026-1-{day} 9:00:00" for day in range(1, 9)),
    " 2026-01-03 09:00:00 ",
    "1899-1-1 0:00:00",
]
RAW_VALUES_BY_COLUMN = {
    "hire_date": [
        None,
        "2024-2-29",
        " 2020-01-05",
        "2031-7-1",
        "2023-2-29",
        "2020",
        "2020-01-05\t",
        "5/1/2020",
    ],
    "updated_at": PARSEABLE_TIMESTAMPS * 2
    + ["2026-01-03", "2026-1-3 24:00:00", "2026-01-03T09:00:00", ""],
    "is_active": ["true", "TRUE", " y ", "1", "t"] * 2
    + [None, "No", "0", "maybe", "true\t"],
    "department": [
        None,
        "",
        " ",
        "Sales",
        " sales ",
        "sales\t",
        "CAFÉ",
        "Legal, Risk",
        'The "A" Team',
        "it",
    ],
    "salary": ["50000", " +70000.5 ", "1.0000005"] * 3
    + [None, "-1", "0", "1e5", "1,000", "5.", "9" * 23],
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the source table's schema."""
    schema = StructType.fromDDL(ALL_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


class EdgeCaseDataGenerator(random.Random):
    """Random source table generator that is deterministic for a given seed."""

    def tables(self) -> dict[str, list[tuple]]:
        """Generate rows for every source table, keyed by table name."""
        files, lines = self._deliveries()
        return {
            "extract_files": files,
            "extract_lines": lines,
            "landed_employees": [self._landed(record_id) for record_id in range(500)],
            "department_targets": self._targets(),
            "employee_changes": self._with_copies(
                [*map(self._change, range(700)), *self._peers()]
            ),
            "stored_fact": self._with_copies([self._fact_row() for _ in range(80)]),
            "stored_versions": [self._version(version_id) for version_id in range(300)],
            "record_requests": [
                (
                    number,
                    self._pick(*SKEWED_EMPLOYEE_IDS, None, "nobody"),
                    self._time(None),
                )
                for number in range(200)
            ],
            "quality_checks": self._suite(),
            "check_results": self._with_copies(
                [self._result(result_id) for result_id in range(400)]
            ),
            "check_runs": self._with_copies([self._audit_row() for _ in range(80)]),
            "events": self._with_copies(
                [self._event(number // 2) for number in range(200)]
            ),
            "customer": [
                (key, self._pick(None, -1.5, 0.0, 7.0, float("nan")))
                for key in range(20)
            ],
            "orders": [self._order(key) for key in range(40)],
            "lineitem": [
                (
                    self.randrange(50),
                    self._pick(None, 1, 2),
                    self._pick(None, -1.0, 3.0),
                )
                for _ in range(90)
            ],
        }

    def _pick(self, *values):
        return self.choice(values)

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def _time(self, *alternatives: datetime | None) -> datetime | None:
        """Return a timestamp at or near a month boundary in the feed, or occasionally one of ``alternatives``."""
        if alternatives and self.random() < 0.08:
            return self.choice(alternatives)
        year, month = divmod(2023 * 12 + 10 + self.randrange(28), 12)
        return datetime(year, month + 1, 1) + timedelta(
            seconds=self._pick(0, 0, -0.000001, 43200, 86400, 86400.5)
        )

    def _email(self) -> str | None:
        return (
            self.choice(EMAILS)
            if self.random() < 0.8
            else f"p{self.randrange(250)}@x.example"
        )

    def _landed(self, record_id: int) -> tuple:
        run_date = self.choice(RUN_DATES)
        region = self.choice(REGIONS)
        if (run_date, region) == (RUN_DATES[2], "far_east"):
            region = "north"
        ingested_at = datetime.fromisoformat(str(run_date)) + timedelta(
            hours=12 * (region == "north")
        )
        record = (
            self.choice(SKEWED_EMPLOYEE_IDS),
            self._email(),
            *map(self.choice, RAW_VALUES_BY_COLUMN.values()),
        )
        return (
            record_id,
            *record,
            region,
            f"employees_{region}.csv",
            ingested_at,
            run_date,
        )

    def _change(self, change_id: int) -> tuple:
        record = (
            self.choice(SKEWED_EMPLOYEE_IDS),
            self._email(),
            self.choice(HIRE_DATES),
            self._time(None),
            self.choice(FLAGS),
        )
        return (
            change_id,
            *record,
            *map(self.choice, (DEPARTMENTS, SALARIES, REGIONS)),
            self._time(),
        )

    @staticmethod
    def _peers() -> list[tuple]:
        """Build a department with a salary median absolute deviation (MAD) of 1 and values at and just beyond 6 MADs."""
        deviations = [*["-1", "0", "1"] * 5, "-6", "6", "-6.000001", "6.000001"]
        hired_at = datetime(2024, 3, 1)
        return [
            (
                -number,
                f"P{number}",
                None,
                hired_at.date(),
                hired_at,
                True,
                "audit",
                100 + deviation,
                "north",
                hired_at,
            )
            for number, deviation in enumerate(map(Decimal, deviations), start=1)
        ]

    def _fact_row(self) -> tuple:
        updated_at = self._pick(None, datetime(2025, 6, 1), datetime(2026, 1, 4, 9))
        loaded_at = self._pick(None, datetime(2024, 12, 31), datetime(2026, 1, 1))
        record = (
            self._pick(*SKEWED_EMPLOYEE_IDS, None, "gone"),
            self._email(),
            self.choice(HIRE_DATES),
            updated_at,
        )
        return (
            *record,
            self._pick(*DEPARTMENTS, None, "closed"),
            self.choice(SALARIES),
            "cc1",
            loaded_at,
        )

    def _version(self, version_id: int) -> tuple:
        start = datetime(2023, 7, 1) + timedelta(days=100 * self.randrange(-3, 10))
        end = self._pick(
            None,
            *(start + timedelta(days=days) for days in (100, 100, 100, 200, 0, -100)),
        )
        values = (
            self._pick(None, "ann@x.example"),
            "sales",
            self._pick(None, *[Decimal(1)] * 4),
            True,
        )
        return (
            version_id,
            self._pick(*SKEWED_EMPLOYEE_IDS, "gone"),
            *values,
            self._pick(start, self._time()),
            start,
            end,
        )

    def _result(self, result_id: int) -> tuple:
        run_id = self._pick("stuck", *(f"run {self.randrange(30)}" for _ in "ab"))
        failing_rows = self._pick(None, 0, 3)
        return (
            result_id,
            run_id,
            self.randrange(1, 18),
            self._pick(failing_rows, 0, -1, 1200),
            self._time(),
        )

    def _audit_row(self) -> tuple:
        return (
            f"run {self.randrange(50)}",
            self._time(),
            self._pick(0, 10, 10),
            *(self.randrange(3) for _ in range(3)),
        )

    def _event(self, event_id: int) -> tuple:
        return (
            event_id,
            self._time(None),
            self._pick(None, 1, 1, 2, 3),
            self._pick(None, "view", "View"),
        )

    def _order(self, key: int) -> tuple:
        ordered_at = self._pick(None, datetime(2001, 1, 1, 23), datetime(2001, 1, 2))
        return (
            key,
            self._pick(None, *range(25)),
            self._pick(None, "F", "O", "f", "P"),
            ordered_at,
        )

    def _deliveries(self) -> tuple[list[tuple], list[tuple]]:
        """Generate the ``extract_files`` and ``extract_lines`` rows.

        Runs 1, 3 and 6 are valid. Run 2 has malformed files, run 4 an unparseable timestamp and run 5 no extract.
        """
        standard_header = list(RECORD_FIELDS)
        wide_header = ["Email", *reversed(standard_header), "cost center", "salary"]
        malformed_lines = [
            'E1,"ann@x.example',
            "E2" + "," * 9,
            "NA,ann@x.example",
            '"",x',
            " ",
        ]
        file_specs = [
            (1, "employees_north.csv", standard_header, 60, [""]),
            (1, "employees_far_east.csv", wide_header, 40, []),
            (1, "employees.csv", standard_header, 3, malformed_lines),
            (2, "employees_north.csv", wide_header, 10, []),
            (2, "employees_far_east.csv", standard_header, 10, malformed_lines),
            (2, "employees_süd.csv", standard_header[1:-1], 5, []),
            (2, "employees_lakes.csv", standard_header, 0, [""]),
            (2, "employees_isles.csv", standard_header, 2, malformed_lines[2:]),
            (2, "employees_tundra.csv", None, 0, []),
            (3, "employees_north.csv", standard_header, 50, ["E7", 'E8,back\\"slash']),
            (3, "employees_.csv", standard_header, 20, []),
            (4, "employees_north.csv", standard_header, 5, ["E1,,,2026-01-03"]),
            (5, "Employees_North.CSV", standard_header, 5, []),
            (6, "employees_north.csv", standard_header[::-1], 70, []),
            (6, "employees_a.csv.csv", standard_header, 10, []),
        ]
        files, lines = [], []
        for file_id, (day, file_name, header, row_count, extra_lines) in enumerate(
            file_specs
        ):
            files.append(
                (
                    file_id,
                    date(2026, 1, day),
                    file_name,
                    header and self._csv(header),
                    datetime(2026, 1, day, 3),
                )
            )
            csv_lines = [
                self._csv(map(self._field, header)) for _ in range(row_count)
            ] + extra_lines
            lines += [
                (3 * (len(lines) + index), file_id, text)
                for index, text in enumerate(csv_lines)
            ]
        return files, self.sample(lines, len(lines))

    def _field(self, column_name: str) -> str:
        pools = RAW_VALUES_BY_COLUMN | {
            "employee_id": SKEWED_EMPLOYEE_IDS,
            "email": EMAILS,
            "updated_at": PARSEABLE_TIMESTAMPS,
        }
        value = self.choice(pools.get(column_name, [None, "x", "a, b"]))
        return self._pick("", "NA", "null", "#N/A N/A") if value is None else value

    def _csv(self, fields) -> str:
        def format_field(field: str) -> str:
            needs_quotes = "," in field or '"' in field or self.random() < 0.1
            return '"' + field.replace('"', '""') + '"' if needs_quotes else field

        return ",".join(map(format_field, fields))

    @staticmethod
    def _targets() -> list[tuple]:
        spelling_variants = [
            ("Sales", 50000, 10),
            (" sales", 60000, None),
            ("CAFÉ", None, 3),
            ("it", 1, 1),
            ("it", 1, 1),
        ]
        return [
            *spelling_variants,
            ("unknown", 0, 0),
            ("Legal, Risk", -1, -1),
            ("unstaffed", 5, 5),
            (None, 7, 7),
            ("", 8, 8),
        ]

    @staticmethod
    def _suite() -> list[tuple]:
        rules = [
            ("stored_fact", "employee_id", "not_null", None),
            ("stored_fact", "email", "unique", []),
            ("stored_fact", "salary", "non_negative", []),
            ("stored_fact", "email", "non_negative", []),
            ("stored_fact", "department", "accepted_values", ["sales", None, "it's"]),
            ("stored_fact", "department", "accepted_values", []),
            ("stored_fact", "department", "accepted_values", None),
            (
                "stored_fact",
                "department",
                "relationships",
                ["department_targets", "department"],
            ),
            ("stored_fact", "department", "relationships", ["department_targets"]),
            (
                "stored_fact",
                "department",
                "relationships",
                ["department_targets", "target_headcount"],
            ),
            ("stored_fact", "EMAIL", "not_null", []),
            ("stored_fact", None, "unique", []),
            ("employee_changes", None, "not_empty", None),
            ("check_runs", None, "not_empty", None),
            ("x; DROP TABLE y", None, "not_empty", None),
            (None, None, None, None),
        ]
        severities = ["error", "warn", "WARN"]
        return [
            (
                check_id,
                f"check_{check_id}",
                f"100% of rule {check_id}",
                severities[check_id % 3],
                *rule,
            )
            for check_id, rule in enumerate(rules, start=1)
        ]
