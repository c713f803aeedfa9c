"""Mixing sources to target weights under one token budget.

Weights sit on a tree of domains, languages and sources. The budget runs down
the tree: each node splits what it got among its children by weight, and a
child that holds too few tokens leaves its shortage to its siblings; only when
a whole branch is short does the shortage reach the branch's own siblings.
Each source then gives its first tokens in a seeded order of its documents,
going through further epochs when its share exceeds what it holds. Everything
is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import staged

LEVELS = ("domain", "lang", "source")
#: Ranges of the seeded order per source; only the range that the budget cuts is sorted.
RANGES = 4096


def estimated_tokens(text: Column) -> Column:
    """About one token per four UTF-8 bytes, one at least; null counts as empty."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _weight(path: Column, weights: dict[str, float]) -> Column:
    """The weight that ``weights`` gives to ``path``; 1 for any other."""
    out = F.lit(1.0)
    for name, w in weights.items():
        out = F.when(path == name, F.lit(float(w))).otherwise(out)
    return out


def _split(nodes: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Add ``share``: ``budget`` split among siblings by ``weight``, none above its ``room``.

    Siblings fill up in the order of room per weight. Once those before a
    sibling are full, it is full too if the rest of the budget, split by
    weight among the rest, covers its room.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), *LEVELS[: len(parents) + 1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The level falls below room per weight for good at the first sibling that isn't full.
    nodes = nodes.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < F.col("room"))
    final = F.min(
        F.when(F.col("_open"), F.struct(F.col("room") / F.col("weight"), (-F.col("_level")).alias("less")))
    ).over(Window.partitionBy(*parents))
    return nodes.withColumn("_final", -final["less"]).withColumn(
        "share", F.when(F.col("_open"), F.col("_final") * F.col("weight")).otherwise(F.col("room"))
    ).drop("_level", "_open", "_final")


def budgets(leaves: DataFrame, weights: dict[str, float], budget: float, epochs: int) -> DataFrame:
    """``(domain, lang, source, tokens, share)`` from ``leaves(domain, lang, source, tokens)``.

    Keys of ``weights`` are paths: ``web``, ``web/en`` or ``web/en/news``. A
    node may receive ``epochs`` times its tokens at most. A weight of 0 leaves
    a node out.
    """
    path = [F.concat_ws("/", *[F.coalesce(F.col(c), F.lit("")) for c in LEVELS[: k + 1]]) for k in range(3)]
    leaves = leaves.withColumns({f"w{k}": _weight(path[k], weights) for k in range(3)})
    leaves = leaves.where("w0 > 0 and w1 > 0 and w2 > 0").withColumn("room", F.col("tokens") * float(epochs))
    top = leaves.groupBy("domain").agg(F.sum("room").alias("room"), F.first("w0").alias("weight"))
    top = _split(top, [], F.lit(float(budget))).select("domain", F.col("share").alias("got"))
    mid = leaves.groupBy("domain", "lang").agg(F.sum("room").alias("room"), F.first("w1").alias("weight"))
    mid = _split(_with(mid, top, ["domain"]), ["domain"], F.col("got")).select(
        "domain", "lang", F.col("share").alias("got")
    )
    low = leaves.withColumn("weight", F.col("w2"))
    return _split(_with(low, mid, ["domain", "lang"]), ["domain", "lang"], F.col("got")).select(
        *LEVELS, "tokens", "share"
    )


def _with(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, null equal to null, with the keys of ``left``."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(right, same).drop(*[f"_{k}" for k in keys])


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    domain: Column,
    budget: int | None = None,
    epochs: int = 4,
    seed: int = 11,
) -> DataFrame:
    """Rows of ``docs(doc_id, text, lang, source, ...)`` chosen to meet ``weights``, with ``epoch`` and ``tokens``.

    ``domain`` names a row's domain. ``budget`` is in estimated tokens; by
    default it is what ``docs`` holds. A document is returned once for each
    epoch that takes it (``epoch`` from 0), with all its columns; columns
    already called ``epoch`` or ``tokens`` are replaced. The last epoch of a
    source ends with the document that reaches its share. Rows with a null
    language or source form branches of their own, null texts count as one
    token, and repeated rows are separate documents.
    """
    identity = F.xxhash64("doc_id", F.octet_length("text"))
    place = lambda epoch: F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "_key"), 1)
    rows = docs.drop("epoch").withColumns(
        {"tokens": estimated_tokens(F.col("text")), "_domain": domain, "_key": identity}
    )
    slim = staged(rows.select(F.col("_domain").alias("domain"), "lang", "source", "tokens", "_key"), "mix-rows")
    held = slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = held.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(held, weights, budget, epochs).select(
        *LEVELS,
        F.floor(F.col("share") / F.col("tokens")).alias("full"),
        (F.col("share") % F.col("tokens")).alias("rest"),
    )
    plan = staged(plan, "mix-plan")
    # The last epoch of a source ends inside one range of its seeded order: find it by sums, sort only that range.
    last = _with(slim, plan.where("rest > 0"), list(LEVELS)).withColumn("_at", place(F.col("full")))
    last = last.withColumn("_range", F.shiftright("_at", 51))
    before = Window.partitionBy(*LEVELS).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = last.groupBy(*LEVELS, "_range").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    ranges = ranges.where("before < rest and rest <= before + sum").select(*LEVELS, "_range", "before")
    inside = _with(last, ranges, [*LEVELS, "_range"])
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("_at")) + F.col("before")
    ends = (
        inside.withColumn("_sum", running).where("_sum >= rest").groupBy(*LEVELS).agg(F.min("_at").alias("end"))
    )
    ends = ends.withColumnsRenamed({c: f"_{c}" for c in LEVELS})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]
    plan = staged(
        plan.join(ends, same, "left").select(
            *[F.col(c).alias(f"_leaf_{c}") for c in LEVELS], F.col("full").alias("_full"), F.col("end").alias("_end")
        ),
        "mix-ends",
    )
    leaf = (
        F.col("_domain").eqNullSafe(F.col("_leaf_domain"))
        & F.col("lang").eqNullSafe(F.col("_leaf_lang"))
        & F.col("source").eqNullSafe(F.col("_leaf_source"))
    )
    copies = F.col("_full") + F.coalesce((place(F.col("_full")) <= F.col("_end")).cast("long"), F.lit(0))
    chosen = rows.join(plan, leaf).withColumn("_copies", copies).where("_copies > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies").cast("int") - 1))).select(
        *[c for c in docs.columns if c not in ("epoch", "tokens")], "epoch", "tokens"
    )
