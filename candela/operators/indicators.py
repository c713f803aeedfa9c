"""Technical indicators over per-ticker bar series.

Every indicator is a window function over one ticker's bars in time order;
frames count rows (bars), not calendar days, and are partial at the start of a
series. The close is the only input, so a series is described by a key column
(ticker), ordering columns ((date) or (date, time)) and ``close``.

Two ways to evaluate the same expressions:

* ``add_indicators`` windows over the whole series of each ticker. One sort per
  ticker, one shuffle.
* ``add_indicators_chunked`` splits each series into chunks (a day, a year ...)
  and gives every chunk the few bars before it as look-back ("halo"), so that a
  ticker with a huge history is spread over many tasks. The result is identical
  because no indicator looks further back than ``IndicatorParams.lookback`` bars.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candela.schemas import DOWNTREND, SIDEWAYS, UPTREND


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths (in bars) and constants of the indicator set."""

    bb_window: int = 20
    bb_width: float = 2.0
    rsi_periods: int = 14
    sma_short: int = 5
    sma_long: int = 20
    momentum_lag: int = 5
    # Relative gap under which SMA_5 and SMA_20 count as equal (0 = exact).
    trend_tolerance: float = 1e-12

    @property
    def lookback(self) -> int:
        """How many bars before a row can influence that row's indicators."""
        return max(
            self.bb_window - 1,
            self.sma_long - 1,
            self.sma_short - 1,
            # avg_gain over p rows needs the change of the oldest, so p closes back.
            self.rsi_periods,
            self.momentum_lag,
        )


DEFAULT_PARAMS = IndicatorParams()

INDICATOR_COLUMNS = [
    "prev_close",
    "daily_return",
    "BB_middle",
    "BB_std",
    "BB_upper",
    "BB_lower",
    "price_change",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "RSI",
    "SMA_5",
    "SMA_20",
    "Trend",
    "Momentum",
]
# The set the serving index stores (no daily return).
SERVING_INDICATOR_COLUMNS = [
    "BB_middle",
    "BB_std",
    "BB_upper",
    "BB_lower",
    "RSI",
    "SMA_5",
    "SMA_20",
    "Trend",
    "Momentum",
]


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def series_window(partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Rows of one series in time order; NULL ``time`` (a daily bar) sorts first."""
    return Window.partitionBy(*partition).orderBy(*[_asc(c) for c in order])


def _last(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def daily_returns(df: DataFrame, w: WindowSpec) -> DataFrame:
    """``prev_close`` and percentage ``daily_return``; NULL on a zero or NULL divisor."""
    return df.withColumn("prev_close", F.lag("close", 1).over(w)).withColumn(
        "daily_return",
        F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close")) * F.lit(100.0),
    )


def bollinger_bands(df: DataFrame, w: WindowSpec, p: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Rolling mean and sample deviation of the close, and the bands around the mean."""
    frame = _last(w, p.bb_window)
    width = F.lit(float(p.bb_width))
    return (
        df.withColumn("BB_middle", F.avg("close").over(frame))
        # NULL under two closes whatever the session's legacy statistics setting.
        .withColumn(
            "BB_std", F.when(F.count("close").over(frame) >= 2, F.stddev_samp("close").over(frame))
        )
        .withColumn("BB_upper", F.col("BB_middle") + F.col("BB_std") * width)
        .withColumn("BB_lower", F.col("BB_middle") - F.col("BB_std") * width)
    )


def gain_loss(df: DataFrame, w: WindowSpec) -> DataFrame:
    """Close-to-close change split into non-negative gain and loss (0 when unknown)."""
    change = F.col("price_change")
    return (
        df.withColumn("price_change", F.col("close") - F.lag("close", 1).over(w))
        .withColumn("gain", F.when(change > 0, change).otherwise(F.lit(0.0)))
        .withColumn("loss", F.when(change < 0, -change).otherwise(F.lit(0.0)))
    )


def rsi(df: DataFrame, w: WindowSpec, p: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """RSI from simple rolling means of gain and loss; NULL when the mean loss is 0."""
    frame = _last(w, p.rsi_periods)
    return (
        df.withColumn("avg_gain", F.avg("gain").over(frame))
        .withColumn("avg_loss", F.avg("loss").over(frame))
        .withColumn(
            "RSI",
            F.lit(100.0)
            - F.lit(100.0) / (F.lit(1.0) + F.try_divide(F.col("avg_gain"), F.col("avg_loss"))),
        )
    )


def moving_averages(df: DataFrame, w: WindowSpec, p: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Short and long simple moving averages of the close."""
    return df.withColumn("SMA_5", F.avg("close").over(_last(w, p.sma_short))).withColumn(
        "SMA_20", F.avg("close").over(_last(w, p.sma_long))
    )


def trend_label(short: Column, long: Column, tolerance: float = 1e-12) -> Column:
    """Uptrend / Downtrend / Sideways from two averages.

    The two count as equal (Sideways) when either is NULL or their gap is within
    ``tolerance`` of the larger magnitude; 0 restores exact comparison.
    """
    tol = F.lit(float(tolerance))
    equal = F.abs(short - long) <= tol * F.greatest(F.abs(short), F.abs(long))
    return (
        F.when(short.isNull() | long.isNull(), F.lit(SIDEWAYS))
        .when(equal, F.lit(SIDEWAYS))
        .when(short > long, F.lit(UPTREND))
        .when(short < long, F.lit(DOWNTREND))
        .otherwise(F.lit(SIDEWAYS))
    )


def trend(df: DataFrame, p: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Trend state label from SMA_5 and SMA_20 (a state, not a crossing event)."""
    return df.withColumn("Trend", trend_label(F.col("SMA_5"), F.col("SMA_20"), p.trend_tolerance))


def momentum(df: DataFrame, w: WindowSpec, p: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """Close minus the close ``momentum_lag`` bars earlier."""
    return df.withColumn("Momentum", F.col("close") - F.lag("close", p.momentum_lag).over(w))


Extra = Callable[[DataFrame, WindowSpec], DataFrame]


def _apply_all(
    df: DataFrame, w: WindowSpec, p: IndicatorParams, with_returns: bool, extra: Extra | None = None
) -> DataFrame:
    if extra is not None:
        df = extra(df, w)
    if with_returns:
        df = daily_returns(df, w)
    df = bollinger_bands(df, w, p)
    df = gain_loss(df, w)
    df = rsi(df, w, p)
    df = moving_averages(df, w, p)
    df = trend(df, p)
    return momentum(df, w, p)


def add_indicators(
    bars: DataFrame,
    key: Sequence[str] = ("ticker",),
    order: Sequence[str] = ("date",),
    params: IndicatorParams = DEFAULT_PARAMS,
    with_returns: bool = True,
    extra: Extra | None = None,
) -> DataFrame:
    """All indicators, windowing over each key's whole series.

    All windows share one partitioning and ordering, so Spark plans a single
    exchange and sort followed by a chain of window operators.
    """
    return _apply_all(bars, series_window(key, order), params, with_returns, extra)


def add_indicators_chunked(
    bars: DataFrame,
    chunk: Column,
    key: Sequence[str] = ("ticker",),
    order: Sequence[str] = ("date",),
    params: IndicatorParams = DEFAULT_PARAMS,
    with_returns: bool = True,
    extra: Extra | None = None,
) -> DataFrame:
    """All indicators, windowing over chunks of each series plus their look-back.

    ``chunk`` must be non-decreasing along the series order (a day, a month or
    a year of ``date``). Each chunk is evaluated together with the last
    ``params.lookback`` bars before it, taken from earlier chunks however short
    they are, so results equal those of ``add_indicators`` while no task holds
    more than one chunk of a ticker. Only ``close`` and the ordering columns of
    look-back bars are shuffled. ``extra(df, window)`` may add further window
    columns over the same chunk window (look-back bars precede a chunk's own).

    ``bars`` is read twice (own rows and look-back), so it should be a stored
    table or a materialized DataFrame (``candela.config.materialize``) rather
    than an expensive computation.
    """
    k = params.lookback
    key, order = list(key), list(order)
    own = bars.withColumn("_chunk", chunk)

    # The last k bars of every chunk: only these can be look-back for a later chunk.
    slim = own.select(*key, *order, "_chunk", "close")
    tail_rank = F.row_number().over(
        Window.partitionBy(*key, "_chunk").orderBy(*[_desc(c) for c in order])
    )
    tails = slim.withColumn("_rd", tail_rank).where(F.col("_rd") <= k).drop("_rd")
    # A tail bar is look-back for every later chunk that starts within k bars of
    # it. Those chunks' first bars are among the next k tail bars of the key.
    following = F.collect_list("_chunk").over(series_window(key, order).rowsBetween(1, k))
    halo = (
        tails.withColumn("_next", following)
        .select(
            *key,
            *order,
            "close",
            F.explode(
                F.array_distinct(F.filter(F.col("_next"), lambda c: c != F.col("_chunk")))
            ).alias("_target"),
        )
        .withColumn("_own", F.lit(False))
    )
    frame = own.withColumn("_target", F.col("_chunk")).drop("_chunk").withColumn("_own", F.lit(True))
    both = frame.unionByName(halo, allowMissingColumns=True)
    out = _apply_all(both, series_window([*key, "_target"], order), params, with_returns, extra)
    return out.where(F.col("_own")).drop("_target", "_own")
