"""Near-duplicate vectors by cosine similarity.

The signs of a vector's products with random hyperplanes give it a bucket in
each of several tables. Vectors that share a label and a bucket are compared
exactly in double precision, in blocks, and linked vectors form components.
The number of hyperplanes follows the number of vectors, which keeps buckets
at about the same size; the number of tables follows from it, so that a pair
at the threshold is missed with the same small probability at every scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import staged
from candela.llm.components import connected_components

#: Vectors per bucket to aim for, and vectors of a bucket that one task compares with as many others.
BUCKET, BLOCK = 500, 1500


def tables_for(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """``(hyperplanes per table, tables)`` for so many vectors of a label."""
    planes = max(4, math.ceil(math.log2(max(1, vectors) / BUCKET))) if vectors > BUCKET else 4
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - same))


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, missed: float = 1e-4, seed: int = 5
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two rows link when they have the same label, not null, and a cosine of at
    least ``threshold``. ``n_links`` counts the rows linked directly;
    ``component_id`` is the smallest id reachable over links, the row's own
    included, and ``kept`` marks the row that has it. ``missed`` is the
    probability not to find a pair exactly at the threshold. Vectors that are
    null, empty, zero or hold a null or non-finite number link with nothing,
    nor do vectors of different lengths. Repeated rows are separate vectors,
    linked with each other; equal vectors are compared once for all.
    """
    sizes = vectors.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0]
    planes, tables = tables_for(sizes or 0, threshold, missed)
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label")
    hashed = vectors.select(*columns, F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        _signs(planes, tables, seed), "row long, vec_id long, label string, vector binary, signs array<int>"
    )
    rows = staged(hashed, "vector-signs")
    classes = staged(
        rows.where("vector is not null and label is not null")
        .groupBy("label", "vector")
        .agg(F.min("row").alias("class"), F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.first("signs").alias("signs")),
        "vector-classes",
    )

    # A large bucket is cut into parts, and each pair of parts is compared by a task of its own.
    bucket = ["label", "length", "table", "sign"]
    slots = classes.select("class", "n", "label", "vector", "signs", F.octet_length("vector").alias("length"), F.posexplode("signs").alias("table", "sign"))
    parts = slots.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    parts = parts.select(*bucket, F.ceil(F.col("members") / BLOCK).cast("int").alias("parts"))
    members = slots.join(parts, bucket).withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
    members = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")})
    found = staged(
        members.select(*bucket, "low", "high", "part", "class", "n", "vector", "signs")
        .groupBy(*bucket, "low", "high")
        .applyInArrow(_compare(threshold), "class long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    groups = classes.join(links, "class", "left").join(joined.withColumnRenamed("node", "class"), "class", "left")
    groups = groups.withColumn("component", F.coalesce("component", "class"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(names, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.select("vec_id", "label", "vector")
        .join(groups, ["label", "vector"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _signs(planes: int, tables: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Unit vectors as bytes, null where a vector links with nothing, and their bucket in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, directions = TaskContext.get().partitionId() << 33, {}
        powers = 1 << np.arange(planes)
        for batch in batches:
            units, signs = [], []
            for v in batch.column("embedding").to_pylist():
                x = np.array(v or [], np.float64)  # a null component becomes NaN
                norm = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if x.any() and np.isfinite(x).all() else 0
                if not norm or not np.isfinite(norm):
                    units.append(None)
                    signs.append(None)
                    continue
                if len(x) not in directions:
                    directions[len(x)] = np.random.default_rng([seed, len(x)]).standard_normal((tables, planes, len(x)))
                x = x / norm
                units.append((x + 0.0).tobytes())
                signs.append((directions[len(x)] @ x > 0) @ powers)
            yield pa.record_batch(
                {
                    "row": pa.array(range(number, number + len(units)), pa.int64()),
                    "vec_id": batch.column("vec_id"),
                    "label": batch.column("label"),
                    "vector": pa.array(units, pa.binary()),
                    "signs": pa.array(signs, pa.list_(pa.int32())),
                }
            )
            number += len(units)

    return run


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        low, high, t = (table.column(c)[0].as_py() for c in ("low", "high", "table"))
        names, n, part = (table.column(c).to_numpy() for c in ("class", "n", "part"))
        x = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(len(names), -1)
        signs = np.array(table.column("signs").to_pylist(), np.int32)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, root = np.zeros(len(names), np.int64), names.copy()
        close = x[left] @ x[right].T >= threshold
        if low == high:
            np.fill_diagonal(close, False)
        # A pair that met in an earlier table was counted there.
        for before in range(t):
            close &= signs[left, before][:, None] != signs[right, before][None, :]
        links[left] = close @ n[right]
        if low != high:
            links[right] = close.T @ n[left]
        # Hand the smallest name along the links until each connected set here has one.
        a, b = np.nonzero(close)
        a, b = left[a], right[b]
        while True:
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            if (root == before).all():
                break
        keep = links > 0
        return pa.table({"class": names[keep], "links": links[keep], "root": root[keep]})

    return run
