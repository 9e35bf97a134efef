import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farelake.functions import clock, csv_text, labels, macros, money, predicates
from farelake.months import Month, MonthRange
from tests.building import make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over the given values, exposed as column ``x``."""

    def evaluate_expression(expression, sql_type, values):
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in make_df(spark, {"x": sql_type}, [[value] for value in values])
            .select(column)
            .collect()
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, sql_type, cases):
        assert (
            dict(zip(cases, evaluate(expression, sql_type, cases), strict=True))
            == cases
        )

    return assert_cases


def test_trip_key_treats_nulls_as_empty_strings(spark):
    rows = [
        (1, "2021-01-15 08:30:00"),
        (None, "2021-01-15 08:30:00"),
        (1, None),
        (None, None),
    ]
    keys = make_df(spark, {"v": "bigint", "t": "timestamp_ntz"}, rows).selectExpr(
        macros.trip_key("v", "t")
    )
    assert [key for [key] in keys.collect()] == [
        "6b4d10ffd954ea47ddde69b022a7766f",
        "5db0d13a5c1ba53ca7e4ce1e4583b8e3",
        "eb4046d4d10c8ae654fd50bace243939",
        "336d5ebc5436534e61d16e63ddfca327",
    ]


def test_only_known_payment_codes_have_descriptions(check):
    cases = {
        0: None,
        1: "Credit card",
        5: "Unknown",
        6: "Voided trip",
        7: None,
        None: None,
    }
    check(macros.payment_type_description("x"), "bigint", cases)


def test_cast_integer_rounds_half_away_from_zero_and_rejects_non_numeric_input(
    check, evaluate
):
    check(
        macros.cast_integer("x"),
        "string",
        {"1.0": 1, "2.5": 3, "-2.5": -3, "4294967296": 2**32, None: None},
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        evaluate(macros.cast_integer("x"), "string", ["x"])


def test_literal_escapes_quotes_and_backslashes(evaluate):
    text = "it's a \\ and a \n"
    assert evaluate(macros.literal(text), "int", [1]) == [text]


def _generate_amounts() -> list[float]:
    rng = random.Random(3)
    random_amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 16), rng.randint(0, 11))
        for _ in range(3000)
    ]
    return [
        0.0,
        1.005,
        -1.005,
        2.675,
        0.125,
        0.004999,
        12.55,
        1e-10,
        5e-10,
        *random_amounts,
    ]


def _round_half_up(amount: float, places: str) -> Decimal:
    return Decimal(repr(amount)).quantize(Decimal(places), ROUND_HALF_UP)


def test_amounts_round_half_up_from_decimal_representation(evaluate):
    amounts = _generate_amounts()
    assert evaluate(money.to_money("x"), "double", amounts) == [
        _round_half_up(amount, "1e-2") for amount in amounts
    ]
    numeric_expr = macros.convert("x", "double", macros.NUMERIC_TYPE)
    assert evaluate(numeric_expr, "double", amounts) == [
        _round_half_up(amount, "1e-9") for amount in amounts
    ]


def test_sum_money_raises_on_amount_overflow(evaluate):
    with pytest.raises(Exception, match="too large for an amount of money"):
        evaluate(money.sum_money("x"), "double", [10.0, 1e37])


def test_sum_money_is_exact_and_returns_null_for_all_null_input(evaluate):
    amounts = _generate_amounts()
    assert evaluate(money.sum_money("x"), "double", amounts) == [
        sum(_round_half_up(amount, "1e-2") for amount in amounts)
    ]
    assert evaluate(money.sum_money("x"), "double", [0.1] * 3 + [None]) == [
        Decimal("0.30")
    ]
    assert evaluate(money.sum_money("x"), "double", [0.004]) == [Decimal("0.00")]
    assert evaluate(money.sum_money("x"), "double", [None]) == [None]


def test_split_fields_round_trips_csv_writer_output(evaluate):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a ,"é\\$1🚕\u2028', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['long, "quoted" ' * 50_000, ""])
    lines = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        lines.append(buffer.getvalue())
    assert evaluate(csv_text.split_fields("x"), "string", lines) == records


def test_numeric_parsing_requires_plain_decimal_notation(check):
    invalid = dict.fromkeys(
        [
            " 1",
            "1 ",
            "1e3",
            "NaN",
            "Infinity",
            "1d",
            "0x1",
            "-",
            ".",
            "1,5",
            "١",
            "9" * 400,
        ]
    )
    check(
        csv_text.parse_value("x", "double"),
        "string",
        {"7": 7.0, "-7.25": -7.25, ".50": 0.5, **invalid},
    )
    max_long = 2**63 - 1
    rounded = {
        "1.0": 1,
        "-.5": -1,
        "2.49": 2,
        f"{max_long}": max_long,
        f"{max_long}.4": max_long,
        f"{max_long}.5": None,
    }
    check(csv_text.parse_value("x", "bigint"), "string", {**rounded, **invalid})


def test_timestamp_parsing_rejects_invalid_and_incomplete_values(check):
    invalid = [
        "2019-02-29 00:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01",
        "2019-01-01T00:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = {
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    check(csv_text.parse_value("x", "timestamp_ntz"), "string", cases)


@pytest.mark.parametrize(
    "time", ["2019-03-10 02:30:15", "2019-11-03 01:30:15", "1969-12-31 23:59:59"]
)
def test_clock_functions_ignore_session_time_zone(spark, time):
    timestamp = datetime.fromisoformat(time)
    df = make_df(spark, {"x": "timestamp_ntz"}, [[time]]).withColumn(
        "s", clock.to_epoch_seconds("x")
    )
    actual = df.select(
        "s",
        clock.from_epoch_seconds("s"),
        clock.truncate_to_hour("x"),
        clock.truncate_to_month("x"),
        clock.iso_weekday("x"),
    )
    assert tuple(actual.first()) == (
        (timestamp - datetime(1970, 1, 1)).total_seconds(),
        timestamp,
        timestamp.replace(minute=0, second=0),
        timestamp.date().replace(day=1),
        timestamp.isoweekday(),
    )


def test_between_days_includes_entire_end_date(check):
    cases = {
        "2018-12-31 23:59:59": False,
        "2019-01-01": True,
        "2019-03-31 23:59:59": True,
        "2019-04-01": False,
    }
    check(
        predicates.between_days("x", date(2019, 1, 1), date(2019, 3, 31)),
        "timestamp_ntz",
        cases,
    )


def test_equals_ignore_case_matches_any_case_without_trimming(check):
    cases = {"CENTRAL PARK": True, "Central Park ": False, None: None}
    check(predicates.equals_ignore_case("x", "Central park"), "string", cases)


def test_base_normalization_trims_spaces_but_not_other_whitespace(check):
    check(
        labels.parse_base_number("x"),
        "string",
        {" b00987 ": "B00987", "B00987\n": None, "B0098": None, "": None},
    )
    check(
        labels.normalize_base_name("x"),
        "string",
        {" straße ": "STRASSE", "\tb1": "\tB1", "  ": None},
    )


def test_month_ranges():
    assert [month.label() for month in Month(2019, 11).through(Month(2020, 1))] == [
        "2019-11",
        "2019-12",
        "2020-01",
    ]
    assert len(MonthRange.year(2019).expected([])) == 12
    assert MonthRange.parse("2021-01").expected([Month(2021, 3)])[-1] == Month(2021, 3)
    with pytest.raises(ValueError, match="not a month"):
        Month.parse("2019-13")
    with pytest.raises(ValueError, match="lies before"):
        MonthRange.parse("2020-02", "2020-01")
