"""Which tickers' daily returns move together.

Every pair of tickers has to be compared, so they are dealt into blocks and each
pair of blocks is one task's work: a few matrix products give the correlation of
all its pairs over the dates that both tickers have. Only each ticker's best
peers leave the task, never a list of all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks carry the functions below with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tickers per block. A year of returns of two blocks takes about 2 MB.
BLOCK = 500
PEERS = "ticker string, peer string, correlation double, shared_dates long"


def co_moving(returns: DataFrame, k: int = 5, least_shared: int = 20, block: int = BLOCK) -> DataFrame:
    """``(ticker, rank, peer, correlation, shared_dates)``: each ticker's ``k`` most correlated peers.

    ``returns(ticker, date, daily_return)`` has one row per ticker and date
    and is read twice. The Pearson correlation covers all dates on which both
    tickers have a finite return. Pairs with fewer than ``least_shared`` such
    dates, or in which one ticker's returns on them are all equal, don't count.
    Correlations are rounded to 12 decimals, so that rounding errors of the sums
    don't decide ties, which go to the peer that sorts first.
    """
    known = returns.where("ticker is not null and abs(daily_return) < double('infinity')")
    series = known.groupBy("ticker").agg(
        F.collect_list(F.unix_date("date")).alias("days"), F.collect_list("daily_return").alias("returns")
    )
    blocks = max(1, -(-known.agg(F.count_distinct("ticker")).first()[0] // block))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("*", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    found = dealt.groupBy("low", "high").applyInArrow(_best_peers(k, least_shared), PEERS)
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", "rank", "peer", "correlation", "shared_dates")


def correlations(x: np.ndarray, y: np.ndarray, least_shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of shared dates of every row of ``x`` with every row of ``y``.

    Missing returns are NaN, and so are correlations that don't count.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    # Around their own mean, returns far from 0 lose no digits in the sums of squares.
    centred = lambda v, has: np.where(has, v - np.where(has, v, 0).sum(axis=1, keepdims=True) / np.maximum(has.sum(axis=1, keepdims=True), 1), 0)
    a, b, has_x, has_y = centred(x, has_x), centred(y, has_y), has_x.astype(float), has_y.astype(float)
    n = has_x @ has_y.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_a, sum_b, square_a, square_b = a @ has_y.T, has_x @ b.T, (a * a) @ has_y.T, has_x @ (b * b).T
        spread_a, spread_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
        r = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    # What is left of a spread after cancellation may be rounding error: look at those pairs' returns themselves.
    doubtful = (n >= least_shared) & ((spread_a <= 1e-6 * square_a) | (spread_b <= 1e-6 * square_b))
    for i, j in zip(*np.nonzero(doubtful), strict=True):
        shared = (has_x[i] > 0) & (has_y[j] > 0)
        u, v = x[i][shared], y[j][shared]
        if u.min() == u.max() or v.min() == v.max():
            r[i, j] = np.nan
        else:
            u, v = u - u.mean(), v - v.mean()
            r[i, j] = (u @ v) / np.sqrt((u @ u) * (v @ v))
    r[n < least_shared] = np.nan
    return np.clip(r, -1, 1).round(12), n.astype(np.int64)


def _best_peers(k: int, least_shared: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        # In order of name, a stable sort by correlation leaves ties to the peer that sorts first.
        table = table.sort_by("ticker")
        names, own = np.array(table.column("ticker").to_pylist(), object), table.column("own").to_numpy()
        days = [np.array(d, np.int64) for d in table.column("days").to_pylist()]
        dates = np.unique(np.concatenate(days))
        values = np.full((len(names), len(dates)), np.nan)
        for row, d, r in zip(values, days, table.column("returns").to_pylist(), strict=True):
            row[np.searchsorted(dates, d)] = r
        low, high = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        r, shared = correlations(values[low], values[high], least_shared)
        out = []
        sides = [(low, high, r, shared)]
        if own.min() == own.max():
            np.fill_diagonal(r, np.nan)
        else:
            sides.append((high, low, r.T, shared.T))
        for mine, others, corr, dates_shared in sides:
            best = np.argsort(-corr, axis=1, kind="stable")[:, :k]  # NaN sorts last
            i, j = np.repeat(np.arange(len(mine)), best.shape[1]), best.ravel()
            counts = ~np.isnan(corr[i, j])
            i, j = i[counts], j[counts]
            out.append((names[mine[i]], names[others[j]], corr[i, j], dates_shared[i, j]))
        ticker, peer, correlation, n = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table(
            {
                "ticker": pa.array(ticker.tolist(), pa.string()),
                "peer": pa.array(peer.tolist(), pa.string()),
                "correlation": correlation,
                "shared_dates": n,
            }
        )

    return run
