"""Round trips through the file sources and sinks."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from edgecast.sources.files import read_csv, read_json_arrays, write_csv, write_json_records, write_report

SCHEMA = "game_id string, game_date date, market_prob double, settlement_agrees boolean"


def rows(spark):
    return spark.createDataFrame(
        [("a", dt.date(2026, 1, 2), 0.25, True), ("b", None, None, False), ("c,d", dt.date(2026, 2, 1), 1.0, None)],
        SCHEMA,
    )


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(rows(spark), folder)
    back = read_csv(spark, folder, SCHEMA)
    assert sorted(back.collect()) == sorted(rows(spark).collect())


def test_csv_keeps_odd_text_and_a_new_table_replaces_the_old_one(spark, tmp_path):
    path = str(tmp_path / "t")
    at = dt.datetime(2025, 11, 2, 6, 30, 0, 123456)  # in New York, this wall time comes twice
    texts = [' a, "b"\\', "two\r\nlines\n", "\\", '"', "", None, "'x'\t"]
    table = spark.createDataFrame([(i, text, 0.1 * i, at) for i, text in enumerate(texts)], "n int, s string, x double, t timestamp")
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        write_csv(table, path)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        back = read_csv(spark, path, "s string, n int, absent date, x double, t timestamp").orderBy("n")
        assert back.select("n", "s", "x", "t").collect() == [(i, text or None, 0.1 * i, at) for i, text in enumerate(texts)]
    with pytest.raises(Exception, match="stop"):
        write_csv(table.withColumn("x", F.raise_error(F.lit("stop")).cast("double")), path)
    assert read_csv(spark, path, "n int, absent date").where("absent is null").count() == len(texts)


def test_csv_of_others_is_typed_by_name(spark, tmp_path):
    (tmp_path / "f.csv").write_text("x,n,extra,d\nn/a,1.0,q,2026-01-02\nNaN,1.5,q,n/a\n2,7,q,\n")
    rows = read_csv(spark, str(tmp_path / "f.csv"), "n int, x double, d date").collect()
    assert [tuple(row) for row in rows] == [(1, None, dt.date(2026, 1, 2)), (None, None, None), (7, 2.0, None)]
    with pytest.raises(ValueError, match="a, b"):
        read_csv(spark, str(tmp_path / "f.csv"), "n int", required=("a", "n", "b"))


def test_json_records_append_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="json-") + "/log"
    write_json_records(rows(spark), folder)
    write_json_records(rows(spark).limit(1), folder, mode="append")
    back = spark.read.schema(SCHEMA).json(folder)
    assert back.count() == 4
    text = spark.read.text(folder).where(F.col("value").contains('"b"')).first()["value"]
    assert json.loads(text)["market_prob"] is None


def test_json_array_files(spark):
    folder = tempfile.mkdtemp(prefix="arr-")
    with open(f"{folder}/one.json", "w") as fh:
        json.dump([{"game_id": "x", "market_prob": 0.5}, {"game_id": "y"}], fh, indent=2)
    back = read_json_arrays(spark, folder, "game_id string, market_prob double")
    assert sorted((r["game_id"], r["market_prob"]) for r in back.collect()) == [("x", 0.5), ("y", None)]


def test_report_refuses_non_finite_numbers(spark):
    folder = tempfile.mkdtemp(prefix="rep-")
    ok = spark.createDataFrame([(1, 0.5)], "n int, x double")
    write_report(ok, folder + "/ok")
    assert json.loads(spark.read.text(folder + "/ok").first()["value"]) == {"n": 1, "x": 0.5}
    bad = spark.createDataFrame([(1, float("nan"))], "n int, x double")
    with pytest.raises(Exception):
        write_report(bad, folder + "/bad")


def test_reports_refuse_numbers_that_are_not_finite_at_any_depth(spark):
    from edgecast.sources.files import finite_report

    good = spark.sql("select named_struct('a', array(named_struct('b', 1.5D), null)) as report, map('k', 2D) as m")
    assert finite_report(good).count() == 1
    for text in ("named_struct('a', array(named_struct('b', double('NaN'))))", "map('k', double('Infinity'))"):
        with pytest.raises(Exception, match="non-finite"):
            finite_report(spark.sql(f"select {text} as report")).collect()
