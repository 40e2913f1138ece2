"""Test column functions against Python reference results."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwire.functions import arrays, literals, numbers
from haulwire.functions.signing import hmac_sha256, signing_key
from haulwire.operators.json_paths import extract_json_leaves
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, evaluate, collect_tuples, parse_utc
from tests.test_feed import signature

_rng = random.Random(9)
SAMPLES = [
    "",
    "aaa",
    *(
        "".join(_rng.choices("aaBß1 \t\n\r-😀é\xa0", k=_rng.randint(1, 30)))
        for _ in range(150)
    ),
]


def wrap_greedily(text: str, width: int) -> list[str]:
    lines = []
    for spaces, word in re.findall(
        "( *)([^ ]+)", re.sub("[\n\r]", " ", text.expandtabs())
    ):
        if lines and len(lines[-1] + spaces + word) <= width:
            lines[-1] += spaces + word
        else:
            lines.append(word)
    return lines


def test_hmac_sha256_with_key_lengths_around_block_size(spark):
    # Dummy secrets for testing only.
    secrets = ["", "clé-ü", *("k" * length for length in (63, 64, 65, 300)), "ü" * 33]
    signatures = evaluate(
        spark, hmac_sha256(signing_key("x"), F.lit("böd¥ 😀")), secrets
    )
    assert signatures == [signature(secret, "böd¥ 😀") for secret in secrets]


def test_parse_double_accepts_only_valid_numbers(spark):
    valid_cases = {" 7.5 ": 7.5, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    invalid_inputs = [
        "1e999",
        "NaN",
        "inf",
        "1d",
        "1,000",
        "\t1",
        "1\n",
        ".",
        "٣",
        "0x10",
        "",
        None,
    ]
    assert evaluate(
        spark, numbers.parse_double("x"), [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_decimal_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {
        "0.125": "0.12",
        "0.135": "0.14",
        "-0.125": "-0.12",
        "0.1250000001": "0.13",
        "0.125" + "0" * 40 + "1": "0.13",
        "0.134" + "9" * 40: "0.13",
        "125e-3": "0.12",
        "1e3": "1000",
        "1e-400": "0",
        "9999999999.994": "9999999999.99",
        "9999999999.995": None,
        "1e999999999": None,
    }
    assert evaluate(spark, numbers.parse_decimal("x", 12, 2), cases) == [
        amount and Decimal(amount) for amount in cases.values()
    ]


def test_integer_functions_match_python(spark):
    values = [-(2**31), -25, -12, -1, 0, 1, 18, 2**31 - 1]
    expression = F.array(
        numbers.floor_divide("x", -7),
        numbers.modulo("x", -7),
        numbers.gcd("x", 12),
        numbers.gcd("x", F.lit(1836311903)),
        numbers.lcm("x", 12),
    )
    expected = [
        [x // -7, x % -7, math.gcd(x, 12), math.gcd(x, 1836311903), math.lcm(x, 12)]
        for x in values
    ]
    assert evaluate(spark, expression, [*values, None], "int") == [
        *expected,
        [None] * 5,
    ]
    assert evaluate(spark, numbers.to_base("x", 2), values, "int") == [
        f"{x:b}" for x in values
    ]


def test_divide_by_zero_returns_infinity_or_null(spark):
    actual = evaluate(
        spark, numbers.divide("x", F.lit(0)), [2.0, -2.0, 0.0, None], "double"
    )
    assert actual == [math.inf, -math.inf, None, None]


@pytest.mark.parametrize("mode", ["edge", "wrap", "reflect"])
def test_pad_array_matches_numpy(spark, mode):
    values = [[1.0], [1.0, 2.0], [1.0, 2.0, 3.0, 4.0]]
    expected = [np.pad(array, (3, 5), mode).tolist() for array in values]
    actual = evaluate(
        spark, arrays.pad_array("x", 3, 5, mode), [*values, [], None], "array<double>"
    )
    assert actual == [*expected, [], None]


def test_timestamp_range_boundaries_and_malformed_literals(spark):
    noon = "2024-03-01 12:00:00"
    cases = {
        f'["{noon}",{noon}]': ("range", True),
        f"({noon},)": ("range", False),
        f'(,"{noon}")': ("range", False),
        "(,)": ("range", True),
        "empty": ("empty", False),
        f'["{noon},)': ("malformed", None),
        '["",)': ("malformed", None),
        "[2024-02-30 00:00:00,)": ("malformed", None),
        "(,)\n": ("malformed", None),
    }
    df = create_literal_df(
        spark,
        [(literal, parse_utc(noon)) for literal in cases],
        "x string, at timestamp",
    )
    result_df = literals.with_parsed_range(df, "x").select(
        "x", "range_kind", literals.range_contains("at")
    )
    assert_same_rows(
        result_df, [(literal, *expected) for literal, expected in cases.items()]
    )


def test_hstore_parsing_handles_escapes_duplicate_keys_and_long_input(spark):
    long_hstore = ",".join(f'"k{n % 2}"=>"{n}"' for n in range(5000))
    hstore_strings = [
        r'"a,=>\""  => "\\", "n"=>NULL,"q"=>"NULL"',
        long_hstore,
        '"a"=>"1",',
        '"a"=>null',
        "",
        None,
    ]
    df = create_literal_df(spark, list(enumerate(hstore_strings)), "id int, x string")
    expected = [
        (0, 'a,=>"', "\\"),
        (0, "n", None),
        (0, "q", "NULL"),
        (1, "k0", "4998"),
        (1, "k1", "4999"),
    ]
    assert_same_rows(literals.explode_hstore(df, ["id"], "x", "key", "value"), expected)
    assert_same_rows(
        literals.find_malformed_hstore(df, ["id"], "x").select("id"), [(2,), (3,)]
    )


def test_special_functions_and_is_close_match_numpy(spark):
    values = [0.0, 0.5, -3.25, 1000.0, 1000.001]
    x = F.col("x")
    assert evaluate(spark, numbers.sinc(x), values, "double") == pytest.approx(
        np.sinc(values)
    )
    assert evaluate(
        spark, numbers.log_add_exp(x, x * 2), values, "double"
    ) == pytest.approx(np.logaddexp(values, np.multiply(values, 2)))
    for target in (1000.0, np.inf, np.nan):
        inputs = [*values, np.inf, np.nan]
        assert (
            evaluate(spark, numbers.is_close(x, F.lit(target)), inputs, "double")
            == np.isclose(inputs, target).tolist()
        )


def test_cross_product_and_geometric_spacing(spark):
    products = evaluate(
        spark,
        arrays.cross_product("x", F.lit([4.0, -5.0, 6.0])),
        [[1.0, 2.0, 3.0]],
        "array<double>",
    )
    assert products == [np.cross([1, 2, 3], [4, -5, 6]).tolist()]
    geometric_sequence = arrays.evenly_spaced_values(
        F.col("x"), F.lit(16.0), 5, geometric=True
    )
    assert evaluate(spark, geometric_sequence, [1.0, 0.0, -1.0], "double") == [
        [1.0, 2.0, 4.0, 8.0, 16.0],
        None,
        None,
    ]


def test_extract_json_leaves_at_any_depth(spark):
    json_strings = [
        '{"a":{"b":[1.50,{"c":null}],"d":{}},"e":[[true]],"f":"\\ud800"}',
        '{"a":NaN}',
        "[1]",
        '{"a":',
        None,
    ]
    leaves_df = extract_json_leaves(
        create_literal_df(spark, list(enumerate(json_strings)), "n int, body string"),
        ["n"],
        "body",
    )
    expected = [
        ("a.b[]", "number", "1.5"),
        ("a.b[].c", "null", "null"),
        ("a.d", "object", "{}"),
    ]
    expected += [("e[][]", "boolean", "true"), ("f", "string", "?")]
    assert_same_rows(leaves_df, [(0, *leaf) for leaf in expected])


def test_extract_json_leaves_keeps_last_value_for_duplicate_keys(spark):
    json_strings = [
        '{"a":{"gone":1},"b":true,"a":"last"}',
        '{"c":[{"d":1,"d":2}],"e":null}',
    ]
    leaves_df = extract_json_leaves(
        create_literal_df(spark, list(enumerate(json_strings)), "n int, body string"),
        ["n"],
        "body",
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    expected = [(0, "a", "string", "last"), (0, "b", "boolean", "true")]
    assert_same_rows(
        leaves_df, [*expected, (1, "c[].d", "number", "2"), (1, "e", "null", "null")]
    )


def test_range_contains_with_numeric_bounds(spark):
    cases = {
        "[1,2.5)": False,
        "(1,2.5]": True,
        "(,1e3)": True,
        "[3,)": False,
        "empty": False,
        "[a,9]": None,
    }
    ranges_df = literals.with_parsed_range(
        create_literal_df(spark, [(case,) for case in cases], "x string"),
        "x",
        numbers.parse_double,
    )
    assert_same_rows(
        ranges_df.select("x", literals.range_contains(F.lit(2.5))), cases.items()
    )
