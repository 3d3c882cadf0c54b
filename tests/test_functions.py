"""Test column functions on individual values. The malformed text is synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.functions import convert, delimited, text
from tests.support import create_df, collect_dict, create_session

CONVERSION_CASES = {
    convert.to_int: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "2147483648",
                "7.0",
                "1e2",
                "1 200",
                "\t7",
                "7\n",
                "٧",
                "- 7",
            ]
        ),
    },
    convert.to_bigint: {
        "2147483648": 2**31,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    },
    convert.to_quantity: {"": 0, "  ": 0, "-1": -1, "x": None, None: None},
    convert.to_decimal: {
        "1 414": Decimal("1414.00"),
        "2\xa0350.5": Decimal("2350.50"),
        "7.125": Decimal("7.13"),
        "- 7 . 125": Decimal("-7.13"),
        "1.004" + "9" * 50: Decimal("1.00"),
        **dict.fromkeys([None, "", "1,5", ".5", "5.", "1e2", "9" * 16 + ".995", "5\t"]),
    },
    convert.to_date: {
        " 4.1.2023 ": date(2023, 1, 4),
        "29.02.2024": date(2024, 2, 29),
        "10.10.1582": date(1582, 10, 10),
        "1.1.0001": date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "29.02.2023",
                "0.1.2023",
                "1.1.0000",
                "4.1.23",
                "2023-01-04",
                "4.1.2023\n",
            ]
        ),
    },
    text.trim_text: {"  a  b ": "a  b", "\xa0 a\t": "\xa0 a\t", "  ": "", None: None},
    text.match_key: {" ЁЖИК ": "ёжик", "A\xa0": "a\xa0"},
    text.squeeze_spaces: {"a \t\xa0b": "a b", "a\nb": "a\nb"},
    text.words: {'Мяч "мяч", 3 в 1': ["мяч", "3", "в", "1"], None: []},
    delimited.column_name: {" Кол-во на  складе ": "Кол_во_на__складе"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", CONVERSION_CASES, ids=lambda function: function.__name__
)
def test_conversion_does_not_depend_on_ansi_mode(spark, function, ansi):
    session = create_session(spark, {"spark.sql.ansi.enabled": ansi})
    df = create_df(
        session, [(value,) for value in CONVERSION_CASES[function]], "text string"
    ).repartition(1)
    assert (
        collect_dict(df.withColumn("read", function(F.col("text"))), "text", "read")
        == CONVERSION_CASES[function]
    )


def test_trim_text_optionally_strips_non_breaking_spaces(spark):
    assert (
        spark.range(1).select(text.trim_text(F.lit("\xa0 a "), also="\xa0")).first()[0]
        == "a"
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    session = create_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    df = create_df(session, enumerate(timestamps), "id int, at timestamp").withColumn(
        "day", convert.to_utc_date("at")
    )
    assert collect_dict(df, "id", "day") == {
        row_id: timestamp.date() for row_id, timestamp in enumerate(timestamps)
    }


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab ;,"\\\r', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    records.append(['";' * 50_000, "after a very long field"])
    lines = []
    for row_id, record in enumerate(records):
        buffer = io.StringIO()
        separator = rng.choice(";,")
        csv.writer(buffer, delimiter=separator).writerow(record)
        lines.append((row_id, buffer.getvalue().removesuffix("\n"), separator))
    fields = delimited.split_fields(
        delimited.strip_carriage_return(F.col("line")), F.col("separator")
    )
    parsed = create_df(
        spark, lines, "id int, line string, separator string"
    ).withColumn("fields", fields)
    unquoted = parsed.withColumn("fields", F.transform("fields", delimited.unquote))
    assert collect_dict(unquoted, "id", "fields") == dict(enumerate(records))
