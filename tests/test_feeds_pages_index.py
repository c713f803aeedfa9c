"""Vendor shaping, array-file round trips, page blocks and the keyed document index."""

import datetime as dt
import html
import json
import re

from pyspark.sql import functions as F

from candela.functions.html_blocks import div_blocks
from candela.operators import compaction, pages, vendor
from candela.plans import feeds
from candela.schemas import DOCUMENT_SCHEMA
from candela.sinks.arrays import export_bar_arrays
from candela.sinks.index import committed_versions, read_index, seed_index, upsert_documents
from candela.sources.arrays import read_bar_arrays
from tests.compare import data_dir


def test_div_blocks_nested_entities_and_script_text():
    html = '<div class="x q">A<div>B</div>&amp;C</div>'
    assert div_blocks(html, "q") == ["AB&C"]
    html = ("<div class='stock-class'>P&nbsp;1 &#8211; <b>x</b><div class=\"stock-class up\">in</div></div>"
            "<div class='stock-classic'>no</div><script>var s = '<div class=\"stock-class\">fake</div>';</script>"
            "<div class=stock-class>last</div>")
    assert div_blocks(html, "stock-class") == ["P 1 – xin", "in", "last"]
    assert div_blocks(None, "q") == []
    assert div_blocks("<div class='Q'>case</div>", "q") == []


def test_page_blocks_match_a_regular_expression_on_simple_pages(spark):
    # On these pages an ad block holds no nested div, so a pattern finds its end.
    folder = data_dir("sf0.01")
    got = pages.extract_html_blocks(spark.read.parquet(f"{folder}/web_pages.parquet"), "ad").collect()
    want = []
    for row in spark.read.parquet(f"{folder}/web_pages.parquet").collect():
        if row.html is None:
            continue
        blocks = re.findall(r"<div class=['\"]ad['\"]>(.*?)</div>", row.html, flags=re.S)
        texts = [html.unescape(re.sub(r"<[^>]+>", "", b)) for b in blocks]
        want.extend((row.page_id, i + 1, t) for i, t in enumerate(texts))
    assert want
    assert sorted((x.page_id, x.pos, x.text) for x in got) == sorted(want)


def test_export_then_read_gives_back_the_same_bars(spark, tmp_path):
    folder = data_dir("odd")
    arrays = feeds.history_arrays(spark.read.parquet(f"{folder}/vendor_daily.parquet"))
    written = export_bar_arrays(arrays, str(tmp_path / "out")).collect()
    assert len(written) == arrays.count()
    assert all(p.endswith(f"{w.ticker}_stock_data.json") for w, p in ((w, w.path) for w in written))
    back = read_bar_arrays(spark, str(tmp_path / "out" / "*_stock_data.json"))
    exported = arrays.select(F.explode("bars").alias("b")).select(
        F.col("b.Ticker").alias("ticker"), F.to_date(F.col("b.Date")).alias("date"),
        F.col("b.Open").alias("open"), F.col("b.High").alias("high"), F.col("b.Low").alias("low"),
        F.col("b.Close").alias("close"), F.col("b.Volume").alias("volume"),
        F.col("b.Dividends").alias("dividends"), F.col("b.`Stock Splits`").alias("stock_splits"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, exported.collect()))
    body = json.loads((tmp_path / "out" / f"{written[0].ticker}_stock_data.json").read_text())
    assert isinstance(body, list) and set(body[0]) == {"Ticker", "Date", "Open", "High", "Low", "Close", "Volume",
                                                       "Dividends", "Stock Splits"}


def test_minute_messages_parse_back_to_their_rows(spark):
    folder = data_dir("odd")
    msgs = vendor.poll_minute_messages(spark.read.parquet(f"{folder}/vendor_minute.parquet"))
    rows = msgs.collect()
    assert len(rows) == spark.read.parquet(f"{folder}/vendor_minute.parquet").count()
    for r in rows:
        v = json.loads(r.value)
        assert v.get("Ticker") == r.ticker and v.get("Date") == r.date and v.get("Time") == r.time
        assert v.get("Close") == r.close and v.get("Volume") == r.volume
        assert v.get("Current Price") == r.current_price
        assert r.msg_key == r.ticker


def test_current_price_is_the_close_of_the_polls_latest_minute(spark):
    t = dt.datetime(2024, 3, 1, 9, 30)
    rows = [("A", t, 1.0, 10, t + dt.timedelta(minutes=5)),
            ("A", t + dt.timedelta(minutes=1), 2.0, 10, t + dt.timedelta(minutes=5)),
            ("A", t, 1.0, 10, t + dt.timedelta(minutes=9)),
            ("A", t + dt.timedelta(minutes=2), float("nan"), 10, t + dt.timedelta(minutes=9))]
    df = spark.createDataFrame(
        [(a, b, c, c, c, c, v, f) for a, b, c, v, f in rows],
        "ticker string, bar_ts timestamp_ntz, open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz",
    )
    got = sorted((r.fetched_at, r.time, r.current_price) for r in vendor.poll_minute_messages(df).collect())
    assert [g[2] for g in got] == [2.0, 2.0, None, None]
    assert [g[1] for g in got] == ["09:30", "09:31", "09:30", "09:32"]


def doc(spark, key, close):
    values = {f.name: None for f in DOCUMENT_SCHEMA.fields}
    values.update(ticker_date=key, ticker=key.split("_")[0], date=key.split("_")[1], close=close, Trend="Sideways")
    return spark.createDataFrame([tuple(values[f.name] for f in DOCUMENT_SCHEMA.fields)], DOCUMENT_SCHEMA)


def test_index_upserts_by_key_into_new_snapshots(spark, tmp_path):
    root = str(tmp_path / "index")
    assert read_index(spark, root, DOCUMENT_SCHEMA).count() == 0
    seed_index(spark, root, doc(spark, "A_2024-01-01", 1.0).unionByName(doc(spark, "A_2024-01-02", 2.0)))
    upsert_documents(spark, root, doc(spark, "A_2024-01-02", 3.0))
    upsert_documents(spark, root, doc(spark, "A_2024-01-02", 3.0))
    got = {r.ticker_date: r.close for r in read_index(spark, root, DOCUMENT_SCHEMA).collect()}
    assert got == {"A_2024-01-01": 1.0, "A_2024-01-02": 3.0}
    assert committed_versions(spark, root) == [1, 2, 3]


def test_loading_changes_equals_a_full_load_and_leaves_other_months_alone(spark, tmp_path):
    from candela.plans import serving

    def bar(ticker, day, minute, msg_id, arrived):
        close = float((msg_id * 7919) % 101 + 50)
        time = f"09:{minute:02d}" if minute is not None else None
        return msg_id, dt.datetime(2025, 1, arrived), ticker, day, time, close

    # "A" trades every third day and "B" only in some months, so bars that belong together lie in folders far apart.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    bars = [("A", d, m) for d in days[::3] for m in (None, 30, 31)] + [("B", d, None) for d in days if d.month in (1, 2, 6, 10)]
    rows = [bar(*b, i, 1) for i, b in enumerate(bars)]
    late = [("A", days[60], 31), ("A", days[61], 30), ("B", dt.date(2024, 2, 25), None), ("C", days[200], None)]
    rows += [bar(*b, 10_000 + i, 3) for i, b in enumerate(late)]
    raw = spark.createDataFrame(rows, "msg_id long, msg_ts timestamp_ntz, ticker string, date date, time string, close double")
    empty = [F.lit(None).cast("double").alias(c) for c in ("open", "high", "low", "volume", "dividends", "stock_splits", "current_price")]
    raw = raw.select("*", *empty, F.date_format("date", "yyyy").alias("year"), F.date_format("date", "MM").alias("month"), F.date_format("date", "dd").alias("day"))
    full = {r.ticker_date: r for r in serving.documents_from_compacted(compaction.compacted_rows(raw)).collect()}

    roots = [str(tmp_path / name) for name in ("zone", "counts", "index")]
    first = serving.load_changes(raw.where("msg_id < 10000"), dt.datetime(1970, 1, 1), *roots)
    before = {r.ticker_date: r for r in first.collect()}
    files = lambda root: {p: p.stat().st_mtime_ns for p in (tmp_path / root).rglob("part-*")}
    zone, index = files("zone"), files("index")
    changed = {r.ticker_date: r for r in serving.load_changes(raw, dt.datetime(2025, 1, 2), *roots).collect()}
    stored = {r.ticker_date: r for r in serving.read_partitioned_index(spark, roots[2]).collect()}
    assert stored == full and changed == {k: full[k] for k in changed}
    assert {k for k in full if full[k] != before.get(k)} <= set(changed)
    # Two late days of "A" and the next 18 bars, three a day; the late bar of "B" and the next 19, one a day.
    assert len([k for k in changed if k[0] == "A"]) == 8 and len([k for k in changed if k[0] == "B"]) == 20
    assert sum(t == files("zone").get(p) for p, t in zone.items()) >= len(zone) - 4
    assert {str(p).split("month=")[1][:7] for p, t in index.items() if files("index").get(p) != t} == {"2024-02", "2024-03", "2024-06", "2024-07"}
    assert serving.load_changes(raw, dt.datetime(2025, 1, 4), *roots).count() == 0


def test_reports_are_written_per_ticker_and_rewrites_leave_others(spark, tmp_path):
    from pyspark.sql import types as T

    from candela.plans import daily_history
    from candela.sinks.reports import read_indicator_tables, read_summaries

    folder = data_dir("sf0.01")
    bars = daily_history.daily_bars(spark, folder)
    root = str(tmp_path / "reports")
    daily_history.analyse_tickers(bars, root)
    tickers = sorted(r.ticker for r in bars.select("ticker").distinct().collect())
    assert sorted(p.name for p in (tmp_path / "reports" / "analysis_table").iterdir() if p.name.startswith("ticker=")) == [
        f"ticker={t}" for t in tickers
    ]
    # NULL fields are left out of the JSON lines.
    first = next((tmp_path / "reports" / "analysis_table" / f"ticker={tickers[0]}").glob("*.json")).read_text()
    assert '"RSI"' not in first.splitlines()[0] and "null" not in first
    table = daily_history.indicator_table(spark, folder)
    schema = T.StructType([f for f in table.schema.fields if f.name != "ticker"] + [T.StructField("ticker", T.StringType())])
    back = read_indicator_tables(spark, root, schema).select(*table.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    # Rewriting one ticker leaves the other ticker's files in place.
    other = tmp_path / "reports" / "analysis" / f"ticker={tickers[1]}"
    before = sorted(p.name for p in other.iterdir())
    daily_history.analyse_tickers(bars.where(bars.ticker == tickers[0]), root)
    assert sorted(p.name for p in other.iterdir()) == before
    assert read_summaries(spark, root).count() == len(tickers)


def test_reports_tell_an_empty_ticker_from_none(spark, tmp_path):
    from candela.plans import daily_history
    from candela.sinks.reports import read_indicator_tables, read_summaries

    bars = daily_history.daily_bars(spark, data_dir("sf0.001"))
    one = bars.select("ticker").first().ticker
    root = str(tmp_path / "reports")
    daily_history.analyse_tickers(bars.where(bars.ticker == one).withColumn("ticker", F.lit("")), root)
    assert [r.ticker for r in read_summaries(spark, root).collect()] == [""]
    table = daily_history.indicator_table(spark, data_dir("sf0.001"))
    assert {r.ticker for r in read_indicator_tables(spark, root, table.schema).collect()} == {""}
