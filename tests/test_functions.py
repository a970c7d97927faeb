from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from domainsieve.functions import months, names
from domainsieve.functions.bits import MASK_BITS, bit_mask
from domainsieve.functions.funnel import funnel_rates, wilson_lower_bound
from tests.helpers import assert_rows, make_df


def evaluate_expression(spark, data_type, expression, values):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results as a list."""
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(v,) for v in values])
        .select(expression)
        .collect()
    ]


def test_month_arithmetic_crosses_year_boundaries(spark):
    assert [
        months.shift_month("202501", offset) for offset in (-13, -1, 0, 11, 12)
    ] == [
        "202312",
        "202412",
        "202501",
        "202512",
        "202601",
    ]
    assert months.month_range("202411", "202501") == ["202411", "202412", "202501"]
    assert evaluate_expression(
        spark, "string", months.shifted_month(1, "x"), ["202412", "099901"]
    ) == ["202501", "099902"]
    assert evaluate_expression(
        spark, "string", months.shifted_month(-1, "x"), ["202501", "202412"]
    ) == ["202412", "202411"]


def test_first_domain_from_array(spark):
    arrays = [["a.test", "b.test"], [], None, [None, "b.test"]]
    assert evaluate_expression(
        spark, "array<string>", names.first_domain_from_array("x"), arrays
    ) == ["a.test", "", None, None]


def test_first_domain_from_string(spark):
    cases = {"[a]": "a", "[ a , b]": " a ", "[]": "", "[null]": "null", None: None}
    cases |= {"[a]b, c]": "a]b", "[a]b]": "a", "a": "a"}
    assert evaluate_expression(
        spark, "string", names.first_domain_from_string("x"), cases
    ) == list(cases.values())


def test_normalize_name(spark):
    cases = {
        " WWW.É.Test.:80 ": "www.É.test",
        "a..": "a.",
        "a:80.": "a:80",
        "a:": "a:",
        "a:1:2": "a:1",
        "a.\n": "a.\n",
    }
    assert evaluate_expression(
        spark, "string", names.normalize_name("x"), cases
    ) == list(cases.values())


def test_extracts_domain_suffixes_and_words(spark):
    assert evaluate_expression(
        spark, "string", names.domain_suffixes("x"), ["a..c", ""]
    ) == [["c", ".c", "a..c"], [""]]
    assert evaluate_expression(
        spark, "string", names.extract_words("x", 4), ["Loan-top9loan.cafés.test"]
    ) == [["loan", "test"]]


def test_folder_names_are_sanitized_and_unique(spark):
    texts = [
        "money",
        "Money",
        "home, garden",
        "home; garden",
        "études",
        "../up",
        "",
        "x" * 300,
        "x" * 301,
    ]
    folders = evaluate_expression(spark, "string", names.safe_folder_name("x"), texts)
    assert folders[0] == "money"
    assert len(set(folders)) == len(texts)
    assert all(
        0 < len(name) < 100 and name.replace("_", "").replace("-", "").isalnum()
        for name in folders
    )
    assert all(name.isascii() for name in folders)


def test_rates_are_zero_without_a_numerator_and_null_without_a_denominator(spark):
    expected = [
        (1000, 10, 2, 0.01, 0.2, 20.0),
        (0, 10, 2, None, 0.2, None),
        (1000, 0, 2, 0.0, None, 20.0),
        (None, None, None, 0.0, 0.0, 0.0),
        (-100, 5, -1, -0.05, 0.0, 0.0),
    ]
    measures = make_df(
        spark, "sent long, clicked long, filledform long", [row[:3] for row in expected]
    )
    assert_rows(measures.withColumns(funnel_rates()), expected)


def test_wilson_lower_bound_matches_reference_value(spark):
    bound = make_df(spark, "k int, n int", [(10, 100)]).select(
        wilson_lower_bound("k", "n", 1.96)
    )
    assert bound.first()[0] == pytest.approx(0.0552, abs=1e-4)


def test_bit_mask_encodes_conditions_and_rejects_overflow(spark):
    conditions = [col("x") > n for n in range(MASK_BITS + 1)]
    assert evaluate_expression(
        spark, "int", bit_mask(conditions[:-1]), [None, 0, 3, 99]
    ) == [0, 0, 0b111, 2**MASK_BITS - 1]
    with pytest.raises(ValueError, match="conditions"):
        bit_mask(conditions)
