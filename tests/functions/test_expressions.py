from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, to_timestamp_ntz, transform

from tablecast.functions import dates, numbers, parsing, text
from tablecast.sources.literals import literal_table
from tests.support import physical_plan


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expr_fn, values, data_type="string"):
        df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expr_fn(col("x"))).collect()]

    return evaluate_expression


def test_weeks_start_on_monday(evaluate):
    parts = evaluate(
        lambda x: array(*dates.calendar_parts(x).values()),
        [date(2016, 1, 4), date(2016, 1, 3)],
        "date",
    )
    assert parts == [[0, 2016, 1], [6, 2016, 1]]


def test_days_between_counts_calendar_days(evaluate):
    visit_ts = to_timestamp_ntz(lit("2016-01-02 01:00:00"))
    reserved_at = [
        datetime(2016, 1, 1, 23),
        datetime(2016, 1, 2, 22),
        datetime(2016, 1, 4),
        None,
    ]
    lead_days = evaluate(
        lambda x: dates.days_between(x, visit_ts), reserved_at, "timestamp_ntz"
    )
    assert lead_days == [1, 0, -2, None]


def test_split_part_and_leading_parts(evaluate):
    ids = ["air_00ab_2017-04-23", "a__c_d", "a"]
    assert evaluate(lambda x: text.split_part(x, "_", 2), ids) == [
        "2017-04-23",
        "c",
        "",
    ]
    assert evaluate(lambda x: text.leading_parts(x, "_", 2), ids) == [
        "air_00ab",
        "a_",
        "a",
    ]


def test_token_count_includes_empty_tokens(evaluate):
    assert evaluate(text.token_count, ["a  b ", "", "é b\tc", None]) == [4, 1, 1, None]


def test_extract_first_group_distinguishes_empty_match_from_no_match(evaluate):
    actual = evaluate(
        lambda x: text.extract_first_group(x, "<(.*?)>"), ["<a><b>", "<>", "a", None]
    )
    assert actual == ["a", "", None, None]


def test_recode_is_exact_and_not_chained(evaluate):
    recoded = evaluate(
        lambda x: text.recode(x, {"a": "b", "b": "c"}), ["a", "b", "A", None]
    )
    assert recoded == ["b", "c", "A", None]


def test_log_count_round_trips_and_returns_null_for_negatives(evaluate):
    actual = evaluate(
        lambda x: numbers.count_from_log(numbers.log_count(x)), [0, 41, -1], "bigint"
    )
    assert actual == [0, pytest.approx(41), None]


def test_fractional_power_of_a_negative_is_null(evaluate):
    powers = evaluate(lambda x: numbers.fractional_power(x, 2.1), [0, 2, -2], "int")
    assert powers == [0, pytest.approx(2**2.1), None]


def test_fixed_decimals(evaluate):
    formatted = evaluate(
        lambda x: numbers.fixed_decimals(x, 3).cast("string"),
        [1234.5, 0.0625, -0.0001, 1e15, None],
        "double",
    )
    assert formatted == ["1234.500", "0.062", "0.000", "1000000000000000.000", None]


def test_rounded_quotient_is_exact(spark):
    near_ties = [
        (1, 400),
        (3, 2000),
        (-1, 2000),
        (5 * 10**14 + 1, 10**18),
        (10**20 + 1, 16),
    ]
    pairs = near_ties + [
        (num, denom) for num in range(-40, 41) for denom in (1, 3, 16, 80)
    ]
    df = literal_table(
        spark, [(Decimal(a), b) for a, b in pairs], "a decimal(30,0), b bigint"
    )
    actual = df.select(numbers.rounded_quotient(col("a"), col("b"), 3)).collect()
    assert [Fraction(row[0]) for row in actual] == [
        round(Fraction(a, b), 3) for a, b in pairs
    ]


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        ("int", {"-007": -7}, ["+1", " 1", "1\n", "1.0", "2147483648", "١", "-", ""]),
        ("bigint", {"-9223372036854775808": -(2**63)}, ["9223372036854775808"]),
        ("double", {"3": 3.0, "-0.5": -0.5}, [".5", "5.", "1e3", "NaN", "1d", "1,5"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-09 "],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10T02:30:00",
                "2024-03-10 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_expected_formats(evaluate, type_name, accepted, refused):
    parsed = evaluate(lambda x: parsing.parse_as(x, type_name), [*accepted, *refused])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def _parse_csv_values(line):
    return transform(parsing.parse_csv_fields(line), parsing.csv_value)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parsing_round_trips_stdlib_writer_output(evaluate, quoting):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"é \\', k=rng.randrange(4))) for _ in range(num_fields)]
        for num_fields in [1, 2, 5] * 200
    ]
    records.append(['x",' * 100_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    parsed = evaluate(_parse_csv_values, buffer.getvalue().splitlines())
    assert parsed == [[field or None for field in record] for record in records]


def test_malformed_quoting_returns_null(evaluate):
    assert evaluate(_parse_csv_values, ['a,"b', '"a""', '"a"b,c', 'a"b']) == [None] * 4


def test_paired_quotes_in_unquoted_field_are_preserved(evaluate):
    lines = ['5,Al "Ace" Doe,"x, ""y""",a""b,c"d"']
    assert evaluate(_parse_csv_values, lines) == [
        ["5", 'Al "Ace" Doe', 'x, "y"', 'a""b', 'c"d"']
    ]


@pytest.mark.parametrize("separator", ["_", ".", "é"])
def test_split_part_extracts_token_without_split_in_plan(spark, separator):
    templates = [
        "",
        "_",
        "___",
        "a",
        "a_",
        "_a",
        "a__b",
        "ä_b_c",
        "a_b_c_d_e",
        "a\n_ b_",
    ]
    values = [template.replace("_", separator) for template in templates]
    df = spark.createDataFrame(zip([*values, None]), "value string")
    actual = df.select(
        *[text.split_part(col("value"), separator, index) for index in range(4)]
    )
    expected = [[*value.split(separator), "", "", ""][:4] for value in values]
    assert list(map(list, actual.collect())) == [*expected, [None] * 4]
    assert "split" not in physical_plan(actual).lower()
