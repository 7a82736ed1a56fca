import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import lax_json as J
from shelfwise.functions.text import clean_name


def typed(spark, text, fn):
    df = spark.createDataFrame([(text,)], "v string").select(F.try_parse_json("v").alias("doc"))
    return df.select(fn(J.field(F.col("doc"), "$.x")).alias("r")).collect()[0].r


def test_integer_rules(spark):
    ok = {'{"x": 5}': 5, '{"x": 2.0}': 2, '{"x": "5"}': 5, '{"x": " -7 "}': -7, '{"x": 1e2}': 100,
          '{"x": 1e7}': 10_000_000}
    for text, want in ok.items():
        assert typed(spark, text, J.lax_int) == want, text
    for text in ['{"x": 2.5}', '{"x": "2.5"}', '{"x": "2.0"}', '{"x": true}', '{"x": null}', '{}',
                 '{"x": "abc"}', '{"x": [1]}']:
        assert typed(spark, text, J.lax_int) is None, text


def test_money_rounds_half_up_to_ten_places(spark):
    assert typed(spark, '{"x": 34.9000000000007}', J.lax_decimal) == Decimal("34.9000000000")
    assert typed(spark, '{"x": 0.00000000005}', J.lax_decimal) == Decimal("1E-10")
    assert typed(spark, '{"x": "12.5"}', J.lax_decimal) == Decimal("12.5")
    assert typed(spark, '{"x": "12d"}', J.lax_decimal) is None


def test_timestamps(spark):
    want = dt.datetime(2026, 7, 1, 10, 0)
    for text in ['{"x": "2026-07-01T10:00:00Z"}', '{"x": "2026-07-01 12:00:00+02:00"}',
                 '{"x": "2026-07-01 10:00:00"}', '{"x": "2026-07-01T10:00:00z"}',
                 '{"x": 1782900000}']:
        assert typed(spark, text, J.lax_timestamp) == want, text
    assert typed(spark, '{"x": "2026"}', J.lax_timestamp) == dt.datetime(1970, 1, 1, 0, 33, 46)
    for text in ['{"x": "yesterday"}', '{"x": "2026-07"}', '{}', '{"x": 253402300800000}', '{"x": -1e17}', '{"x": 1e40}',
                 '{"x": "0000-01-01 00:00:00"}']:
        assert typed(spark, text, J.lax_timestamp) is None, text


def test_large_unix_times_are_milliseconds(spark):
    for number, want in {"1782900000000": dt.datetime(2026, 7, 1, 10), "1782900000000.5": dt.datetime(2026, 7, 1, 10, 0, 0, 500),
                         "20000000000": dt.datetime(2603, 10, 11, 11, 33, 20), "20000000001": dt.datetime(1970, 8, 20, 11, 33, 20, 1000),
                         "-20000000000": dt.datetime(1336, 3, 23, 12, 26, 40),
                         "-20000000001": dt.datetime(1969, 5, 14, 12, 26, 39, 999000)}.items():
        for text in (f'{{"x": {number}}}', f'{{"x": "{number}"}}'):
            assert typed(spark, text, J.lax_timestamp) == want, text


def test_presence_versus_null(spark):
    df = spark.createDataFrame([('{"a": null}',)], "v string").select(F.try_parse_json("v").alias("doc"))
    row = df.select(J.is_present(J.field(F.col("doc"), "$.a")).alias("a"),
                    J.has_value(J.field(F.col("doc"), "$.a")).alias("av"),
                    J.is_present(J.field(F.col("doc"), "$.b")).alias("b")).collect()[0]
    assert (row.a, row.av, row.b) == (True, False, False)


def test_name_cleaning(spark):
    names = ["  RIDGE   T-SHIRT ", "men's 3d\ttee", "fjäll åsen", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(clean_name(F.col("n")).alias("c")).collect()]
    assert got == ["Ridge T-Shirt", "Men'S 3D Tee", "Fjäll Åsen", None]


def test_only_one_whole_value_counts_as_json(spark):
    whole = ['{"a": 1}', ' {"a": 1} ', '[1, 2]', '"text"']
    partial = ['{"a": 1} xyz', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '1],[2', '{"a": 1', '', '{"a": 1},"end"']
    df = spark.createDataFrame([(t,) for t in whole + partial], "v string")
    got = {r.v: r.ok for r in df.select("v", J.strict_json(F.col("v")).isNotNull().alias("ok")).collect()}
    assert got == {t: t in whole for t in whole + partial}
