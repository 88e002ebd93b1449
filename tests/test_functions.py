"""Test row-level expressions. The malformed values below are synthetic."""

import csv
import hashlib
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from rosterlake.functions import times
from rosterlake.functions.cleaning import clean_field, surrogate_key, is_unparseable
from rosterlake.functions.columns import validate_identifier
from rosterlake.functions.csv_text import (
    NULL_TOKENS,
    has_unclosed_quote,
    null_if_token,
    split_fields,
)
from tests.compare import assert_rows
from tests.scale import configured

PARSEABLE_VALUES = {
    "hire_date": {"2024-02-29": date(2024, 2, 29), " 2024-2-9 ": date(2024, 2, 9)},
    "updated_at": {
        "2026-5-1 9:00:07": datetime(2026, 5, 1, 9, 0, 7),
        " 2026-05-01 00:00:00": datetime(2026, 5, 1),
    },
    "is_active": {
        "TRUE": True,
        " y ": True,
        "1": True,
        "No": False,
        "f": False,
        "0": False,
    },
    "salary": {
        "+5": Decimal(5),
        " -0.5": Decimal("-0.5"),
        "1.0000005": Decimal("1.000001"),
        "007": Decimal(7),
    },
}
UNPARSEABLE_VALUES = {
    "hire_date": [
        "",
        "2023-2-29",
        "2024",
        "2024-02",
        "24-1-1",
        "2024-1-1\t",
        "2024-1-1 0:00:00",
        "0000-1-1",
    ],
    "updated_at": [
        "2026-05-01",
        "2026-05-01 24:00:00",
        "2026-05-01T09:00:00",
        "2026-5-1 9:0:0",
        "2026-5-1 9:00:00Z",
    ],
    "is_active": ["", "maybe", "true\t", "2", "yes\n"],
    "salary": [
        "",
        "1e5",
        "1,000",
        "$5",
        "5.",
        ".5",
        "٥",
        "9" * 23,
        "9" * 22 + ".9999995",
    ],
}


@pytest.mark.parametrize("field", PARSEABLE_VALUES)
def test_typed_fields_parse_only_supported_formats(frame, field):
    expected = [(text, value, False) for text, value in PARSEABLE_VALUES[field].items()]
    expected += [(text, None, True) for text in UNPARSEABLE_VALUES[field]] + [
        (None, None, False)
    ]
    df = frame(f"{field} string", *(row[:1] for row in expected))
    assert_rows(df.select(field, clean_field(field), is_unparseable(field)), *expected)


def test_blank_departments_are_unknown_and_tabs_are_not_trimmed(frame):
    expected = {
        " CAFÉ ": "café",
        "": "unknown",
        "  ": "unknown",
        None: "unknown",
        "it\t": "it\t",
    }
    df = frame("department string", *zip(expected))
    assert_rows(df.select("department", clean_field("department")), *expected.items())


def test_surrogate_keys_hash_raw_field_values(frame):
    hash_inputs = {
        "Ann@X.example ": "E1-Ann@X.example ",
        "é@x.example": "E1-é@x.example",
        None: "E1-_dbt_null_",
    }
    df = frame(
        "employee_id string, email string", *(("E1", email) for email in hash_inputs)
    )
    expected = [
        (hashlib.md5(text.encode()).hexdigest(),) * 2 for text in hash_inputs.values()
    ]
    assert_rows(
        df.select(clean_field("employee_sk"), surrogate_key("employee_id", "email")),
        *expected,
    )


def test_split_fields_matches_python_csv_reader_on_short_lines(frame):
    lines = [
        "".join(line)
        for length in range(1, 7)
        for line in product('a,"\\', repeat=length)
    ]
    line = F.col("line")
    parsed_df = frame("line string", *zip(lines)).select(
        line, split_fields(line), has_unclosed_quote(line)
    )
    for text, fields, is_unclosed in parsed_df.collect():
        assert fields == next(csv.reader([text])), text
        # An unclosed quote makes csv.reader merge the next line into the same record.
        assert is_unclosed == (len(list(csv.reader([text, "next"]))) == 1), text


def test_long_quoted_field_is_not_truncated(frame):
    text = 'a "b", ' * 100_000
    df = frame("line string", ('x,"' + text.replace('"', '""') + '",y',))
    assert_rows(
        df.select(split_fields(F.col("line")), has_unclosed_quote(F.col("line"))),
        (["x", text, "y"], False),
    )


def test_null_tokens_require_exact_case_sensitive_match(frame):
    non_null_values = ["na", " NA", "NA ", "-", "none", " ", "#N/A N/A "]
    df = frame("field string", *zip([*NULL_TOKENS, *non_null_values]))
    assert_rows(
        df.select(null_if_token(F.col("field")).alias("value")).dropna(),
        *zip(non_null_values),
    )


def test_tenure_is_calendar_year_difference(frame):
    tenures = [
        (date(2025, 12, 31), 1),
        (date(2026, 12, 31), 0),
        (date(2027, 1, 1), -1),
        (None, None),
    ]
    tenure = times.years_of_service(
        "hired", times.timestamp_ntz_literal(datetime(2026, 1, 1))
    )
    assert_rows(
        frame("hired date, expected int", *tenures).select("hired", tenure), *tenures
    )


def test_timestamps_are_independent_of_session_time_zone(spark, frame):
    # 02:30 on this date falls in the daylight saving time gap for Europe/Berlin.
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        start_ts = clean_field("updated_at")
        end_ts = times.timestamp_ntz_literal(datetime(2024, 3, 31, 3, 30, 0, 500_000))
        df = frame("updated_at string", ("2024-3-31 2:30:00",))
        assert_rows(
            df.select(
                start_ts.cast("string"),
                times.month_start(start_ts),
                times.seconds_between(start_ts, end_ts),
            ),
            ("2024-03-31 02:30:00", date(2024, 3, 1), Decimal("3600.5")),
        )


def test_midnight_maps_to_previous_run_date():
    assert times.run_date_at(times.end_of_day(date(2025, 12, 31))) == date(2025, 12, 31)
    assert times.run_date_at(datetime(2026, 1, 1, 0, 0, 1)) == date(2026, 1, 1)


@pytest.mark.parametrize(
    "name", ["", "1st", "a.b", "a b", "a;", "../a", "é", "a\n", None]
)
def test_rejects_unsafe_identifiers(name):
    with pytest.raises(ValueError, match="Unsafe name"):
        validate_identifier(name)
