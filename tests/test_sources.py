"""Tests for table storage, file formats and document parsing."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from haulwire.operators.lookups import last_per_key
from haulwire.sources import fixed_width
from haulwire.sources.batch_tables import BatchTable, KeyedTable, SchemaMismatch
from haulwire.sources.csv_records import parse_numbered_records
from haulwire.sources.database import Database
from haulwire.sources.fixed_width import FixedWidthField
from haulwire.sources.formats import FORMATS, read_with_schema, write_with_schema
from haulwire.sources.html_tables import extract_table_cells
from haulwire.sources.split_store import VerticallyPartitionedStore
from haulwire.sources.sql_scripts import ScriptFolder, split_statements
from haulwire.sources.storage import (
    materialize,
    get_shared_root,
    create_temp_folder,
    work_scope,
)
from haulwire.sources.tables import create_literal_df
from tests.support import assert_same_rows, collect_tuples, parse_utc

TEXTS = [
    None,
    "",
    "NA",
    "null",
    " 007 ",
    'a,"b"\\',
    "1\r\n2\r3\n",
    "#x",
    "Ünï 😀",
    "\x00",
]


def test_materialize_writes_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(3), 0)
    table.append(spark.range(100), 0)
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 90, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        table.append(failing_df)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_keyed_table_compacts_automatically(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: last_per_key(df, ["key"], "version"),
        compact_after=2,
    )
    for version in range(5):
        table.merge(
            create_literal_df(
                spark,
                [("shared", version), (f"own{version}", version)],
                "key string, version int",
            )
        )
    assert_same_rows(
        table.current(),
        [("shared", 4), *((f"own{version}", version) for version in range(5))],
    )
    assert not any("batch=3" in path for path in table.current().inputFiles())


@pytest.mark.parametrize("partition_by", [[], ["kind", "day"]])
@pytest.mark.parametrize("file_format", FORMATS)
def test_write_with_schema_round_trips_and_overwrites(
    spark, tmp_path, file_format, partition_by
):
    rows = [
        (
            text,
            "" if text else None,
            date(2024, 3, 10),
            parse_utc("2024-11-03 04:00:00.000001"),
            Decimal("-0.10"),
        )
        for text in TEXTS
    ]
    rows += [rows[-1], (None,) * 5]
    df = create_literal_df(
        spark,
        rows,
        "text string, kind string, day date, at timestamp, amount decimal(12,2)",
    )
    write_with_schema(
        df.withColumn("kind", F.lit("stale")), str(tmp_path), file_format, partition_by
    )
    write_with_schema(df, str(tmp_path), file_format, partition_by)
    assert_same_rows(read_with_schema(spark, str(tmp_path), file_format), rows)


def test_fixed_width_round_trip(spark, tmp_path):
    fields = [
        FixedWidthField("id", 4, "int"),
        FixedWidthField("amount", 7, "double", decimals=2),
        FixedWidthField("day", 9, "date", "yyyyMMdd"),
    ]
    amounts = {
        1.005: 1.01,
        -2.675: -2.68,
        1e9: None,
        float("nan"): None,
        float("inf"): None,
        None: None,
    }
    day = date(2024, 2, 29)
    path = str(tmp_path / "lines")
    df = create_literal_df(
        spark,
        [(7, amount, day) for amount in amounts] + [(None,) * 3],
        "id int, amount double, day date",
    )
    fixed_width.write_fixed_width(df, path, fields)
    expected = [(7, amount, day) for amount in amounts.values()] + [(None,) * 3]
    assert_same_rows(fixed_width.read_fixed_width(spark, path, fields), expected)
    assert fixed_width.infer_widths(spark, path) == [4, 7, 9]


def test_read_by_pattern_returns_one_row_per_match(spark, tmp_path):
    (tmp_path / "log.txt").write_text("dock 3 took 1.5h, dock 12 took 2h\nnothing\n")
    actual = fixed_width.read_by_pattern(
        spark, str(tmp_path), r"dock (\d+) took ([\d.]+)h", "dock int, hours double"
    )
    assert_same_rows(actual, [(3, 1.5), (12, 2.0)])


def test_database_preserves_strings_and_replaces_table(spark):
    df = create_literal_df(spark, list(enumerate(TEXTS)), "n bigint, text string")
    database = Database.of_session(spark)
    for _ in range(2):
        database.replace(df.where("n < 4"), "texts", page_size=2)
        database.append(df.where("n >= 4"), "texts", page_size=2)
    assert_same_rows(
        database.read_table("texts", split_by='"n"'), list(enumerate(TEXTS))
    )


def test_partitioned_store_rejects_schema_mismatch_without_writing(spark, tmp_path):
    store = VerticallyPartitionedStore(spark, str(tmp_path), "id", ["size"])
    df = spark.range(4).selectExpr("id", "id AS size", "'x' AS note")
    store.append(df)
    for mismatched_df in (
        df.withColumn("size", F.lit("big")),
        df.drop("size"),
        df.withColumn("more", F.lit(1)),
    ):
        with pytest.raises(SchemaMismatch):
            store.append(mismatched_df)
    assert store.details.batch_ids_after(-1) == [0]
    assert collect_tuples(store.select(F.col("size") > 2)) == [(3, 3, "x")]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';', `a;b` /* ; */; -- it's; nothing\n; SELECT 'it\\'s;'"
    assert split_statements(script) == ["SELECT ';', `a;b` /* ; */", "SELECT 'it\\'s;'"]


def test_sql_script_runs_in_order_with_bound_parameters(spark, tmp_path):
    script = """CREATE OR REPLACE TEMP VIEW evens AS SELECT id FROM numbers WHERE id % 2 = 0;
                SELECT count(*), :label, 'é' FROM evens;"""
    (tmp_path / "count.sql").write_text(script, encoding="utf-8")
    store = ScriptFolder(spark, str(tmp_path))
    assert collect_tuples(
        store.run("count.sql", {"numbers": spark.range(5)}, {"label": "'; --"})
    ) == [(3, "'; --", "é")]
    for key in ("missing.sql", f"../{tmp_path.name}/count.sql"):
        with pytest.raises(KeyError):
            store.fetch(key)


def test_html_cells_with_spans_comments_and_missing_end_tags(spark):
    html = """<!-- <table><td>no</table> --><TABLE><tr><th colspan="2"> Flat\n <b>rate</b> <th rowspan=2>p&#233;age
               <tr><td rowspan="2">&lt;5<td></td><td>late<tr><td>x</TABLE>between<table><td>only</table>"""
    df = create_literal_df(
        spark, [(1, html), (2, None), (3, "<p>none</p>")], "id int, html string"
    )
    first_table = {
        (0, 0): (True, "Flat rate"),
        (0, 1): (True, "Flat rate"),
        (0, 2): (True, "péage"),
        (1, 0): (False, "<5"),
        (1, 1): (False, ""),
        (1, 2): (True, "péage"),
        (1, 3): (False, "late"),
        (2, 0): (False, "<5"),
        (2, 1): (False, "x"),
    }
    expected = [(1, 0, *position, *cell) for position, cell in first_table.items()] + [
        (1, 1, 0, 0, False, "only")
    ]
    assert_same_rows(extract_table_cells(df, ["id"], "html"), expected)


def test_work_scope_removes_only_its_own_temp_folders(spark):
    unscoped_dir = Path(urlsplit(create_temp_folder(spark, "test")).path)
    with pytest.raises(InterruptedError), work_scope():
        scoped_dir = Path(urlsplit(create_temp_folder(spark, "test")).path)
        assert scoped_dir.is_dir()
        raise InterruptedError
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_database_load_restarts_when_task_retry_duplicates_rows(spark, monkeypatch):
    database = Database.of_session(spark)
    initial_df = spark.range(5)
    original_write = Database._write
    database.replace(initial_df, "retried")
    duplicate_dfs = [initial_df.limit(2)]

    def write_with_one_retried_task(self, df, table, page_size):
        original_write(
            self,
            df.union(duplicate_dfs.pop()) if duplicate_dfs else df,
            table,
            page_size,
        )

    monkeypatch.setattr(Database, "_write", write_with_one_retried_task)
    database.append(spark.range(5, 8), "retried")
    assert_same_rows(
        database.read_table("retried", split_by='"id"'), [(n,) for n in range(8)]
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_timestamps_near_epoch_round_trip(spark, tmp_path, file_format):
    timestamps = [
        (parse_utc(text),)
        for text in (
            "1969-12-31 23:59:58.5",
            "1969-12-31 23:59:59.999999",
            "1970-01-01",
        )
    ]
    write_with_schema(
        create_literal_df(spark, timestamps, "at timestamp"), str(tmp_path), file_format
    )
    assert_same_rows(read_with_schema(spark, str(tmp_path), file_format), timestamps)


def test_special_character_sequences_round_trip_through_both_csv_readers(
    spark, tmp_path
):
    # Synthetic test data.
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\n\r\\ a#\x00\ufeff', repeat=length)
    ]
    df = create_literal_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    write_with_schema(df, str(tmp_path), "csv")
    assert_same_rows(read_with_schema(spark, str(tmp_path), "csv"), collect_tuples(df))
    lines_df = spark.read.text(str(tmp_path / "csv"), lineSep="\n")
    assert_same_rows(
        parse_numbered_records(lines_df, df.columns).select(*df.columns),
        collect_tuples(df),
    )
