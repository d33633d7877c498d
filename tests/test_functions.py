"""Test the shared column expressions."""

import random
import re
from datetime import date, datetime
from itertools import product

from pyspark.sql.functions import struct

from coverbook.functions import bits, dates, text
from tests.comparing import collect_sorted_rows

_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d-\d\d-\d{4}": "%d-%m-%Y",
}


def evaluate(spark, expression, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", expression).collect())


def parse_in_python(value: str) -> date | None:
    for pattern, date_format in _FORMATS.items():
        if re.fullmatch(pattern, value.strip(" "), re.ASCII):
            try:
                parsed_date = datetime.strptime(value.strip(" "), date_format).date()
            except ValueError:
                return None
            return parsed_date if 1900 <= parsed_date.year <= 2199 else None
    return None


def test_all_supported_formats_parse_to_same_date(strained):
    date_strings = [
        "2011-12-30",
        " 2011-12-30 ",
        "2011-12-30 23:59:59",
        "12/30/2011",
        "30-12-2011",
    ]
    parsed = evaluate(strained, dates.parse_date("value"), date_strings)
    assert set(parsed.values()) == {date(2011, 12, 30)}


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    # Fuzz valid date strings by replacing, inserting or removing characters.
    rng = random.Random(0)
    valid_dates = [
        "2012-02-29",
        "1900-01-01 00:00:00",
        "2199-12-31 10:20:30",
        "2/9/2100",
        "01-03-1999",
    ]
    values = {
        "",
        "2012",
        "9999-12-31",
        "1899-12-31",
        "2200-01-01",
        "2012-01-2T",
        "2012-01-2\t",
    }
    for _ in range(20_000):
        value = rng.choice(valid_dates)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(value) + 1)
            replacement = rng.choice([*"0123456789-/:+ T\t\n٣é", ""])
            value = value[:pos] + replacement + value[pos + rng.randint(0, 1) :]
        values.add(value)
    parsed = evaluate(spark, dates.parse_date("value"), values)
    assert parsed == {value: parse_in_python(value) for value in values}


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    expected = {" east ": "EAST", "\tstraße é": "\tSTRAßE é", "": "", None: None}
    assert evaluate(spark, text.normalize_code("value"), expected) == expected


def test_region_and_day_are_extracted_only_from_valid_file_names(spark):
    expected = {
        "in/x_US_East_day007.csv": ("East", 7),
        "x_US_East_day1234567890.csv": (None, None),
        "x_US_East_day1.csv\n": (None, None),
        "x_US__day1.csv": (None, None),
    }
    region_and_day = struct(text.source_region("value"), text.day_number("value"))
    assert evaluate(spark, region_and_day, expected) == expected


def test_row_hash_distinguishes_values_shifted_between_columns(spark):
    pairs = list(product([None, "", "-", "a", "aa", "1:a", "0:", "1"], repeat=2))
    df = spark.createDataFrame(pairs * 2, "a string, b string")
    hashes = [
        value for (value,) in df.select(text.row_hash("a", "b")).distinct().collect()
    ]
    assert len(hashes) == len(pairs)
    assert {len(value) for value in hashes} == {64}


def test_bit_packed_ranges_round_trip(spark):
    ranges = [(0, 0), (5, 3), (0, 1), (0, 62), (61, 63), (62, 124), (30, 200)]
    df = spark.createDataFrame([*ranges, (1, None)], "start int, stop int")
    unpacked_df = bits.unpack_bits(bits.pack_ranges(df, "start", "stop"), "number")
    assert collect_sorted_rows(unpacked_df) == sorted(
        (a, b, n) for a, b in ranges for n in range(a, b)
    )
