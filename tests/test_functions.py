import hashlib
import sys
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import frame
from tillroll.functions import csv_fields, keys, money, text, times


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def run(column_fn, data_type, inputs):
        df = frame(spark, f"at int, x {data_type}", list(enumerate(inputs)))
        results = dict(df.select("at", column_fn(col("x"))).collect())
        return {value: results[i] for i, value in enumerate(inputs)}

    return run


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set(separators)


def test_clean_text_strips_only_leading_and_trailing_whitespace(evaluate):
    cases = {
        f"{text.WHITE_SPACE}crème  brûlée{text.WHITE_SPACE}": "CRÈME  BRÛLÉE",
        "straße": "STRASSE",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}A",
        " ": "",
        None: None,
    }
    assert evaluate(text.clean_text, "string", cases) == cases


def test_escapes_are_decoded_in_single_left_to_right_pass(evaluate):
    cases = {
        r"a\tb\n": "a\tb\n",
        r"\xe9\xC9": "éÉ",
        r"\\n": r"\n",
        r"\x5cn": r"\n",
        r"\x00": "\0",
        None: None,
    }
    cases |= {
        f"\\u{code_point:04x}0": f"{chr(code_point)}0"
        for code_point in (0x20AC, 0xD7FF, 0xE000, 0xFEFF, 0xFFFE)
    }
    cases |= {
        unchanged: unchanged
        for unchanged in (
            r"salt\pepper",
            r"\x4",
            "end\\",
            f"\\u{0xD800:04x}",
            r"\N",
            "",
        )
    }
    assert evaluate(text.decode_escapes, "string", cases) == cases


def test_parses_only_valid_timestamps_in_supported_formats(evaluate):
    cases = {
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "02/29/2024 23:05": datetime(2024, 2, 29, 23, 5),
        "1500-03-01 00:00:59": datetime(1500, 3, 1, 0, 0, 59),
    }
    invalid_inputs = (
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        "1/1/2024 1:60",
        "2024-1-1 01:00:00",
        "2024-01-01T01:00:00",
    )
    cases |= dict.fromkeys(
        (*invalid_inputs, "0000-01-01 00:00:00", "1/1/2024 1:00\n", None)
    )
    assert evaluate(times.parse_timestamp, "string", cases) == cases


def test_formats_timestamps_with_microsecond_precision(evaluate):
    inputs = [
        "2024-03-10 02:30:00.000000",
        "2024-01-01 00:00:00.120000",
        "1969-12-31 23:59:59.999999",
    ]
    assert evaluate(times.format_micros, "timestamp_ntz", inputs) == dict(
        zip(inputs, inputs)
    )


def test_time_bucket_floors_timestamps_before_and_after_epoch(evaluate):
    cases = {
        "1969-12-31 23:59:59.999999": datetime(1969, 12, 31, 23, 30),
        "2024-03-10 02:29:59.999999": datetime(2024, 3, 10, 2),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
    }
    assert (
        evaluate(
            lambda x: times.time_bucket_start(times.time_bucket(x, 1800), 1800),
            "timestamp_ntz",
            cases,
        )
        == cases
    )


def test_round_money_rounds_half_away_from_zero(evaluate):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal("1.00"),
        None: None,
    }
    assert evaluate(money.round_money, "decimal(18,4)", cases) == cases


@pytest.mark.parametrize(
    ("cents", "expected"), [(50_000, "0.01"), (49_999, "0.00"), (-50_000, "-0.01")]
)
def test_rounded_mean_avoids_double_rounding(spark, cents, expected):
    amounts_df = spark.range(100_000).selectExpr(
        f"IF(id = 0, {cents} * 0.01, 0) AS amount"
    )
    assert amounts_df.agg(money.rounded_mean("amount")).first()[0] == Decimal(expected)


def test_keys_are_md5_of_concatenated_columns(spark):
    df = frame(
        spark,
        "a string, b string, id bigint, at timestamp_ntz",
        [("É", None, 7, "2024-03-10 02:30")],
    )
    hash_inputs = (f"É-{keys.NULL_KEY_PART}", "7|2024-03-10 02:30:00.000000")
    digests = tuple(
        hashlib.md5(hash_input.encode()).hexdigest() for hash_input in hash_inputs
    )
    assert (
        df.select(keys.surrogate_key("a", "b"), keys.version_id("id", "at")).first()
        == digests
    )


def test_split_fields_requires_valid_quoting(evaluate):
    cases = {
        "a,, b,": ["a", "", " b", ""],
        '"a,b","","""",c\\,"d\ne",': ["a,b", "", '"', "c\\", "d\ne", ""],
        '"$1"': ["$1"],
        "": [""],
        '"' + '"",' * 50_000 + '"': ['",' * 50_000],
    }
    cases |= dict.fromkeys(('a"b', '"a"b', '"a', 'a,"b" ', '"a""', 'a""b', '"a"\n'))
    assert evaluate(csv_fields.split_fields, "string", cases) == cases
