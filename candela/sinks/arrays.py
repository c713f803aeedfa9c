"""Export of daily history as one JSON array file per ticker, ``{ticker}_stock_data.json``.

Spark names its own part files, so the per-ticker files are written by the
executors themselves: rows are hash-partitioned by ticker and each task writes
the files of its tickers through the ``pyarrow`` filesystem of the target URI,
each under a temporary name that is then renamed into place. A retried task
rewrites whole files, so the export is idempotent. The layout is the one ``candela.sources.arrays`` reads back.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import hadoop_path, shuffle_partitions

WRITE_STATUS_SCHEMA = "ticker string, path string, bars int"


def export_bar_arrays(arrays: DataFrame, folder: str, indent: bool = True) -> DataFrame:
    """Write ``bars`` of every ticker to ``folder/{ticker}_stock_data.json``.

    Returns a lazy DataFrame of ``(ticker, path, bars)`` write results; the
    files are written when it is evaluated (for example by ``count()``).
    """
    # A folder without a scheme lies on the session's default file system, not on an executor's disk.
    filesystem, resolved = hadoop_path(arrays.sparkSession, folder)
    root = filesystem.makeQualified(resolved).toString().rstrip("/")
    rows = arrays.select("ticker", F.to_json("bars").alias("body"), F.size("bars").alias("n"))

    def write(batches):
        from pyarrow import fs as pafs

        if "://" in root and not root.startswith("file:"):
            filesystem, base = pafs.FileSystem.from_uri(root)
        else:
            filesystem, base = pafs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            tickers, paths, counts = [], [], []
            for ticker, body, n in zip(
                batch.column("ticker").to_pylist(), batch.column("body").to_pylist(), batch.column("n").to_pylist()
            ):
                # A slash would name a folder, and readers skip files whose name starts with a
                # dot or an underscore, as that of an empty ticker would.
                name = quote(ticker, safe=" ^=&") or "%"
                if name[0] in "._":
                    name = f"%{ord(name[0]):02X}{name[1:]}"
                path = f"{base}/{name}_stock_data.json"
                # Re-indented so that each element sits on its own lines.
                text = json.dumps(json.loads(body), indent=4) if indent else body
                # Written under a name of this attempt, then renamed, so a
                # retried or speculative task never leaves a half-written file.
                partial = f"{base}/.{name}_stock_data.json.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(partial) as out:
                    out.write(text.encode("utf-8"))
                filesystem.move(partial, path)
                tickers.append(ticker)
                paths.append(path)
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tickers, pa.string()), pa.array(paths, pa.string()), pa.array(counts, pa.int32())],
                names=["ticker", "path", "bars"],
            )

    # A fixed partition count spreads the files over tasks; the adaptive planner
    # would otherwise merge the small rows of many tickers into one task.
    n = shuffle_partitions(arrays.sparkSession)
    return rows.repartition(n, "ticker").mapInArrow(write, WRITE_STATUS_SCHEMA)
