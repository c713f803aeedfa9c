"""Running daily bars rolled up from minute bars, with state that ends.

While a day can still change, the state store holds each ticker's minute bars of
that day, latest arrivals only, and every micro-batch updates the daily bars it
touches. A message counts only when it arrives within a set time after its
minute, so once the watermark has passed a day, nothing can change it any more:
its state is removed and its daily bar stays in the table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from candela.operators.decode import decode_bars
from candela.schemas import DAILY_ROLLUP_SCHEMA
from candela.streaming.latest import start_keyed_table

# Tasks carry the functions below with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE_TEXT = "^([01][0-9]|2[0-3]):[0-5][0-9]$"
DAILY_KEY = ["ticker", "date"]
PRICES = ["open", "high", "low", "close"]
#: One minute bar in the state. A missing price is NaN, a missing volume NO_VOLUME.
MINUTE_BAR = np.dtype([("minute", "i8"), ("arrived", "i8"), ("msg_id", "i8"), *((p, "f8") for p in PRICES), ("volume", "i8")])
NO_VOLUME = -(2**63)
DAY_SECONDS = 86_400


def _seconds(day: Column, minute: Column) -> Column:
    """A day and its minute as seconds since 1970, taken as plain wall-clock time."""
    return F.unix_date(day).cast("long") * DAY_SECONDS + minute * 60


def minute_bars(messages: DataFrame, allowed_hours: int = 24, disorder: str = "1 hour") -> DataFrame:
    """The minute bars of a message stream that arrived in time, with a watermark on their minute.

    A minute may arrive up to ``allowed_hours`` after it ended up on the
    clock, so a log in order of arrival never brings one further behind the
    newest. ``disorder`` is how much a log may be out of that order.
    """
    bars = decode_bars(messages).where("ticker is not null and date is not null").where(F.col("time").rlike(MINUTE_TEXT))
    minute = F.substring("time", 1, 2).cast("long") * 60 + F.substring("time", 4, 2).cast("long")
    arrived = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("msg_ts"))
    bars = bars.select(
        *DAILY_KEY,
        minute.alias("minute"),
        arrived.alias("arrived"),
        "msg_id",
        *PRICES,
        F.coalesce("volume", F.lit(NO_VOLUME)).alias("volume"),
        F.timestamp_seconds(_seconds(F.col("date"), minute)).alias("bar_time"),
    )
    in_time = F.col("arrived") <= (_seconds(F.col("date"), F.col("minute")) + allowed_hours * 3600) * 1_000_000
    return bars.where(in_time).withWatermark("bar_time", f"{allowed_hours} hours {disorder}")


def latest_minutes(bars: np.ndarray) -> np.ndarray:
    """Of each minute's bars the one that arrived last, in order of time."""
    bars = bars[np.lexsort([bars["msg_id"], bars["arrived"], bars["minute"]])]
    return bars[np.append(bars["minute"][1:] != bars["minute"][:-1], True)]


def daily_bar(bars: np.ndarray) -> dict:
    """The daily bar of a day's minute bars; missing values are left out, and a field without any is null."""
    known = {p: bars[p][~np.isnan(bars[p])] for p in PRICES}
    volumes = bars["volume"][bars["volume"] != NO_VOLUME]
    last = int(bars["minute"][-1])
    return {
        "open": known["open"][0] if len(known["open"]) else None,
        "high": known["high"].max() if len(known["high"]) else None,
        "low": known["low"].min() if len(known["low"]) else None,
        "close": known["close"][-1] if len(known["close"]) else None,
        "volume": int(volumes.sum()) if len(volumes) else None,
        "minutes": len(bars),
        "last_time": f"{last // 60:02d}:{last % 60:02d}",
    }


def _update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    held = np.frombuffer(state.get[0], MINUTE_BAR) if state.exists else np.empty(0, MINUTE_BAR)
    for batch in batches:
        new = np.empty(len(batch), MINUTE_BAR)
        for field in MINUTE_BAR.names:
            new[field] = batch[field]
        held = latest_minutes(np.concatenate([held, new]))
    state.update((held.tobytes(),))
    ticker, day = key
    state.setTimeoutTimestamp(((day - pd.Timestamp(0).date()).days + 1) * DAY_SECONDS * 1000)
    row = pd.DataFrame([{"ticker": ticker, "date": day, **daily_bar(held)}])
    yield row.astype({**dict.fromkeys(PRICES, "float64"), "volume": "Int64"})


def daily_rollup(bars: DataFrame) -> DataFrame:
    """The daily bar of every ticker and day that a micro-batch of ``minute_bars`` touches."""
    return bars.groupBy(*DAILY_KEY).applyInPandasWithState(_update, DAILY_ROLLUP_SCHEMA, "bars binary", "update", "EventTimeTimeout")


def start_minute_rollup(
    logs: list[DataFrame],
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    allowed_hours: int = 24,
    disorder: str = "1 hour",
) -> StreamingQuery:
    """Keep the daily bars of several message logs, read as one stream, in a keyed table partitioned by date.

    Each log has a watermark of its own and the slowest one counts, so a log
    that lags behind the others loses nothing.
    """
    bars = reduce(DataFrame.unionByName, [minute_bars(log, allowed_hours, disorder) for log in logs])
    return start_keyed_table(bars.sparkSession, daily_rollup(bars), DAILY_KEY, table_root, checkpoint, trigger, ["date"])
