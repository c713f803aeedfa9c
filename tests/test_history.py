"""Co-moving tickers over several blocks, and gap backfills that are run again. All bars are made up for the tests."""

import datetime as dt

import numpy as np

from candela.operators.comovement import co_moving


def test_co_moving_tickers_equal_brute_force_over_blocks(spark):
    rng = np.random.default_rng(6)
    market, dates = rng.standard_normal((4, 80)), [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    series = {f"T{i:02d}": market[i % 4] + rng.standard_normal(80) + 1e6 * (i == 7) for i in range(40)}
    series |= {"flat": np.full(80, 0.1), "copy": series["T03"], "copy2": series["T03"], "short": series["T03"]}
    held = {t: rng.random(80) < 0.8 for t in series}
    held["copy"] = held["copy2"] = held["T03"]
    held["short"] = np.arange(80) < 19
    rows = [(t, d, float(r)) for t, v in series.items() for d, r, h in zip(dates, v, held[t], strict=True) if h]
    want = []
    for t, v in series.items():
        peers = []
        for p, w in series.items():
            both = held[t] & held[p]
            if p != t and both.sum() >= 20 and "flat" not in (p, t):
                peers.append((-round(float(np.corrcoef(v[both], w[both])[0, 1]), 9), p, int(both.sum())))
        want += [(t, rank, p, -c, n) for rank, (c, p, n) in enumerate(sorted(peers)[:5], 1)]
    table = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    for block in (7, 500):
        got = co_moving(table, block=block).collect()
        assert sorted((r.ticker, r["rank"], r.peer, round(r.correlation, 9), r.shared_dates) for r in got) == sorted(want)
    assert co_moving(table.limit(0)).count() == 0
