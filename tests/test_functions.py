"""Example-based and property-based tests for column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import brute_force
from windtally.functions import calendar, labels, numbers, text

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, data_type=None) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), data_type)}))
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases


def test_to_number_accepts_only_decimal_notation(spark):
    valid = {
        " 0.25\t\r": 0.25,
        ".5": 0.5,
        "5.": 5.0,
        "+2.5E-3": 0.0025,
        "-1e308": -1e308,
    }
    invalid = [
        "",
        " ",
        "1d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "0,5",
        "1 2",
        "1e999",
        "1\n",
        "٣",
        None,
    ]
    assert_function_outputs(spark, text.to_number, valid | dict.fromkeys(invalid))
    assert_function_outputs(
        spark,
        lambda c: text.to_number(c, decimal_comma=True),
        {"0,5": 0.5, "1,0,0": None},
    )


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_to_number_matches_reference_parser(spark, rng):
    cells = [
        "".join(rng.choices("0019..eE+- \t", k=rng.randint(0, 6))) for _ in range(2000)
    ]
    assert evaluate_column_function(spark, text.to_number, cells) == [
        brute_force.number(cell) for cell in cells
    ]


def test_to_exact_integer_preserves_precision_and_rejects_overflow(spark):
    def make_parser(data_type):
        return lambda cell: text.to_exact_integer(text.to_number(cell), cell, data_type)

    assert_function_outputs(
        spark,
        make_parser("int"),
        {"2023.0": 2023, "2e3": 2000, "5.5": None, "2147483648": None},
    )
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        f" {2**53 + 1}.0\r": 2**53 + 1,
        f"{2**53}.5": None,
    }
    assert_function_outputs(
        spark,
        make_parser("bigint"),
        boundary_cases | {str(2**63): None, "1e300": None, "****": None},
    )


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_plain_number_round_trips_exactly(spark, rng):
    values = [0.0, 1e-4, -1e-3, 1e7, 12345678.9, 5e-324, 1.7e308]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(500)]
    formatted = evaluate_column_function(spark, text.plain_number, values)
    assert [float(s) for s in formatted] == values
    assert formatted == [format(Decimal(s), "f") for s in formatted]
    assert formatted[:5] == ["0.0", "0.0001", "-0.001", "10000000.0", "12345678.9"]


def test_round_even_matches_numpy(spark):
    values = 1 - np.arange(100_001) / 100_000
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_even(value, 4), values
    )
    assert rounded == values.round(4).tolist()


def test_round_even_normalizes_negative_zero(spark):
    (zero,) = evaluate_column_function(
        spark, lambda value: numbers.round_even(value, 4), [-0.00001]
    )
    assert math.copysign(1, zero) == 1


def test_round_total_ignores_floating_point_error_at_ties(spark):
    cases = {1.25: 1.2, 1.25 + 2e-15: 1.2, 1.35 - 2e-15: 1.4, 1.25001: 1.3, None: None}
    assert_function_outputs(spark, lambda value: numbers.round_total(value, 1), cases)


def test_present_value_discounts_only_future_years(spark):
    def discount(year):
        return numbers.present_value(F.lit(121.0), year, 2025, 0.1)

    assert evaluate_column_function(
        spark, discount, [2024, 2025, 2027]
    ) == pytest.approx([121, 121, 100])


def test_leap_model_year_ends_on_december_30(spark):
    last_hours = {2023: datetime(2023, 12, 31, 23), 2024: datetime(2024, 12, 30, 23)}
    assert_function_outputs(
        spark, lambda year: calendar.hour_timestamp(year, F.lit(8760)), last_hours
    )
    dates_by_hour = {
        24: date(2024, 1, 1),
        25: date(2024, 1, 2),
        1417: date(2024, 2, 29),
    }
    assert_function_outputs(
        spark, lambda hour: calendar.hour_date(F.lit(2024), hour), dates_by_hour
    )


def test_extracts_zone_codes(spark):
    cases = {
        "19_ES_PV": "19_ES_PV",
        "16_IT_CN_ShpB": "ITCN",
        "IT_ ITSI": "ITSI",
        "Area SE03": "SE",
        "Area SE031": "Area",
        "x_SO1": "x",
        "x äS1": "S",
        "01_DE_ShpB": "DE",
        "123": "123",
    }
    assert_function_outputs(spark, labels.zone_code, cases)


def test_parses_technology_and_shape_from_plant_names(spark):
    technologies = {
        "wind_on_2033_Z_shape_a": "wind_on",
        "csp_2033_Z": "csp_2033",
        "Gas": "Gas",
    }
    assert_function_outputs(spark, labels.plant_technology, technologies | {None: None})
    assert_function_outputs(
        spark,
        labels.plant_shape,
        {"shape_b_shape_a": "shape_a", "Shape_B": "pv", None: None},
    )
    fleets = {
        "CSP_2033": "pv",
        " Wind_On": "wind_on",
        "wind_off_pv": "pv",
        "Gas": "gas",
    }
    assert_function_outputs(spark, labels.harmonize_tech, fleets | {None: None})


def test_normalizes_manually_entered_labels(spark):
    assert_function_outputs(
        spark,
        labels.shape_label,
        {" Shape_A\t": "shape_a", " NaN": None, "": None, None: None},
    )
    assert_function_outputs(
        spark,
        labels.scenario_label,
        {" 1982.0\r": "1982", "WS1.0": "WS1.0", "1.00": "1.00"},
    )
    assert_function_outputs(
        spark, labels.tech_code, {"Solar PV farm": "pv", "wind_onshore": "wind_onshore"}
    )
