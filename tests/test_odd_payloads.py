"""Messages, files and pages with faults lose only what the fault touches. All content is made up for the tests."""

import time

from pyspark.sql import functions as F

from candela.functions.html_blocks import div_blocks
from candela.sinks.arrays import export_bar_arrays
from candela.sources.arrays import decode_array_bodies, read_bar_arrays


def messages(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, payload string")
    return df.select(
        "msg_id", F.lit(0).alias("msg_partition"), F.col("msg_id").alias("msg_offset"), F.localtimestamp().alias("msg_ts"),
        F.lit(None).cast("string").alias("msg_key"), "payload",
    )


def test_daily_bodies_must_be_one_array_and_keep_their_good_elements(spark):
    one = '{"Ticker":"A","Date":"2024-03-05","Close":1.0}'
    bodies = [one, f"[{one}] tail", f"[7, {one}, null]", f"[{one}]", f'[{one}],"b":[]']
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_path string, body string")
    assert sorted((r.file_path, r.pos, r.close) for r in decode_array_bodies(df).collect()) == [("2", 1, 1.0), ("3", 0, 1.0)]


def test_an_odd_declaration_keeps_the_page_readable():
    assert div_blocks('<![foo]><div class="x">a</div>', "x") == ["a"]
    assert div_blocks('<div class="x">a<![CDATA[ <b>b</b> &lt; 1 < 2 &amp; <a href', "x") == ["ab < 1 < 2 & <a href"]
    assert div_blocks('<div class="x">a<!-- <b>b</b>', "x") == ["a"]
    assert div_blocks(f'<div class="x">a&#{"9" * 5000};</div>', "x") == ["a\ufffd"]


def test_long_broken_pages_take_time_in_proportion():
    start = time.monotonic()
    for broken in ("<a ", '<a b="', "<!--", "<!-- > ", "<![CDATA[ > ", "</a ", "<? "):
        page = '<div class="x">a</div>' + broken * (1_000_000 // len(broken))
        assert div_blocks(page, "x") == ["a"] and div_blocks(page + ">", "x") == ["a"]
    assert time.monotonic() - start < 60


def test_a_slash_in_a_ticker_stays_in_the_file_name(spark, tmp_path):
    df = spark.createDataFrame([("BRK/B", [(1.0,)])], "ticker string, bars array<struct<Close: double>>")
    assert export_bar_arrays(df, str(tmp_path)).count() == 1
    assert [p.name for p in tmp_path.glob("*_stock_data.json")] == ["BRK%2FB_stock_data.json"]


def test_files_of_odd_tickers_are_read_back(spark, tmp_path):
    tickers = ["", ".DJI", "_X", "%", "%2EDJI", "A"]
    rows = [(t, [(t, "2024-03-05", 1.0)]) for t in tickers]
    df = spark.createDataFrame(rows, "ticker string, bars array<struct<Ticker: string, Date: string, Close: double>>")
    assert export_bar_arrays(df, str(tmp_path)).count() == len(tickers)
    assert sorted(r.ticker for r in read_bar_arrays(spark, f"{tmp_path}/*_stock_data.json").collect()) == sorted(tickers)
