"""Tests for JSON layouts, text matrices, row literals and identifiers. The edge-case values are synthetic."""

from __future__ import annotations

import ipaddress
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwire.functions.identifiers import parse_network, parse_uuid
from haulwire.functions.literals import format_composite, with_parsed_composite
from haulwire.plans import feed
from haulwire.sources.sql_scripts import split_statements
from haulwire.sources.tables import create_literal_df
from haulwire.sources.text_matrix import TextMatrixFormat
from tests.rough_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    evaluate,
    records,
    run_sql,
    collect_tuples,
    parse_utc,
)


def test_text_matrix_loads_in_numpy_and_round_trips(spark, tmp_path):
    rows = [
        (125, 0.1 + 0.2),
        (None, math.inf),
        (-3, math.nan),
        (0, -math.inf),
        (1, 5e-324),
    ]
    TextMatrixFormat().write(
        create_literal_df(spark, rows, "a int, b double").coalesce(1),
        str(tmp_path / "matrix"),
    )
    (part_file,) = (tmp_path / "matrix").glob("part-*")
    assert part_file.read_text().startswith("# a b\n1.250000000000000000e+02 3.")
    np.testing.assert_array_equal(np.loadtxt(part_file), np.array(rows, float))
    loaded_df = (
        TextMatrixFormat()
        .read(spark, str(tmp_path / "matrix"), {"a": -1, "b": None})
        .drop("line_text")
    )
    assert collect_tuples(loaded_df) == [
        (125, 0.1 + 0.2, 0),
        (-1, math.inf, 1),
        (-3, None, 1),
        (0, -math.inf, 0),
        (1, 5e-324, 0),
    ]


def test_text_matrix_handles_comments_and_delimiters_and_rejects_ragged_lines(
    spark, tmp_path
):
    (tmp_path / "matrix").write_text("% a;b\n\n 1 ;\t2 % three\n?;\n")
    matrix_format = TextMatrixFormat(";", "%", ("?", ""))
    assert collect_tuples(
        matrix_format.read(spark, str(tmp_path), {"a": 7, "b": 8}).drop("line_text")
    ) == [(1, 2, 0), (7, 8, 2)]
    with pytest.raises(Exception, match="expected 1 values"):
        matrix_format.read(spark, str(tmp_path), {"a": 0}).collect()


def test_row_literals_round_trip_edge_case_strings(spark):
    texts = [*EDGE_CASE_TEXTS, None, '"', '""', '"a', 'a"', "\\", "(a)", 'x" ' * 20_000]
    df = create_literal_df(spark, [(text,) for text in texts], "x string").withColumn(
        "row", format_composite("x", "x")
    )
    parsed_df = with_parsed_composite(df, "row", {"a": "string", "b": "string"})
    assert collect_tuples(parsed_df.select("a", "b", "defect")) == [
        (text, text, None) for text in texts
    ]
    assert evaluate(spark, format_composite(F.lit(1), "x"), [None, "", 'a"\\']) == [
        "(1,)",
        '(1,"")',
        '(1,"a""\\\\")',
    ]


def test_reports_invalid_row_literals(spark):
    df = create_literal_df(spark, [("(1,a\\,b)",), ("(1)",), ('(1,"a)',)], "x string")
    parsed_df = with_parsed_composite(df, "x", {"n": "int", "t": "string"}).drop("x")
    assert collect_tuples(parsed_df) == [
        (1, "a,b", None),
        (None, None, "wrong_field_count"),
        (None, None, "malformed"),
    ]


def test_parses_uuids_to_canonical_form(spark):
    canonical = "0123abcd-0123-4567-89ab-0123456789ab"
    variants = [
        f"urn:uuid:{canonical}",
        f"{{{canonical.upper()}}}",
        canonical.replace("-", ""),
        canonical[1:],
        f"{canonical}\n",
        None,
    ]
    assert evaluate(spark, parse_uuid("x"), variants) == [canonical] * 3 + [None] * 3


def test_parse_network_matches_standard_library(spark):
    rng = random.Random(1)
    texts = [
        "10.0.38.244/20",
        "1.2.3.4",
        "9.9.9.9/0",
        "::",
        "::1",
        "FE80::/10",
        "64:ff9b::1.2.3.4/120",
        "1::",
    ]
    texts += [
        "1.2.3.256",
        "1.2.3.4/33",
        "1::2::3",
        "1:2:3",
        ":::",
        "1:2:3:4:5:6:7::8",
        "",
        "x/1",
        "::/",
    ]
    texts += [
        f"{':'.join(rng.choices(['0', '0', 'a0', 'ffff'], k=8))}/{rng.randint(90, 128)}"
        for _ in range(300)
    ]

    def parse_with_stdlib(text: str) -> dict | None:
        try:
            network = ipaddress.ip_network(text, strict=False)
        except ValueError:
            return None
        return {"ip_version": network.version, "network": str(network)}

    texts = [text for text in texts if not text.startswith("0:0:0:0:0:ffff")]
    assert evaluate(spark, parse_network("x"), texts) == list(
        map(parse_with_stdlib, texts)
    )


def test_nightly_scripts_match_reference_engine(spark, data_root):
    tables_dir = data_root / "sf0.001"
    scripts = dict(collect_tuples(run_sql("FROM sql_scripts", tables_dir)))
    expected = [
        (key, *row)
        for key in feed.NIGHTLY_SCRIPTS
        for row in collect_tuples(
            run_sql(";\n".join(split_statements(scripts[key])), tables_dir)
        )
    ]
    assert_same_rows(feed.nightly_diff_scripts(spark, str(tables_dir)), expected)
    with pytest.raises(KeyError):
        feed.nightly_diff_scripts(spark, str(tables_dir), keys=["diff/INVOICE.sql"])
