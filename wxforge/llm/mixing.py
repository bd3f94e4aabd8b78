"""Mixing sources to target weights, counted in words.

Each source gets a share of all words by its weight, at most ``max_repeats`` times
its own size; what is over goes to the others.  A source is taken whole as often as
fits.  The rest of its budget is filled with documents in a seeded random order,
bucket by bucket; in the bucket where the budget ends, a bounded knapsack over the
counts of equally long documents finds the sum nearest to what is left.

A null source is a source of its own and comes last.  Null and empty texts have size
zero and are never taken.  Repeated rows count as separate documents.  The same
input gives the same mix.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxforge.llm.text import unused_name
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir

BUCKET_ROWS, COARSE = 256, 4096
EXACT = 1 << 21


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size): all words shared by weight, with no target above the cap.

    Sources are ordered by how soon they reach their cap.  One is capped if the words
    left by those before it would give it more than its cap; the others share the rest.
    A source without words keeps its weight's place and has no row in the result.
    """
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy("reach", "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources
              .withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", F.get(cycle, F.col("rank") % len(weights)))
              .withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("reach", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.sum("cap").over(by_cap) + F.col("cap")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(by_cap) + F.col("weight")
    capped = ranked.withColumn("capped", F.col("cap") * weight_left <= left * F.col("weight"))
    shared = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(~F.col("capped"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(shared * F.col("weight") / F.nullif(sharing, F.lit(0.0)))
    return capped.select("source", "source_size", "n_buckets", F.least(target, "cap").alias("target")).where("source_size > 0")


def fit_budget(sizes: list[int], budget: float) -> list[bool]:
    """Which documents to take, so that their sizes sum up nearest to the budget.

    Above ``EXACT`` words, documents are first taken in their order until the rest of the
    budget is small enough for the knapsack; beyond half of all words, those to leave out
    are fitted instead, so that enough documents remain to choose from.
    """
    if budget <= EXACT:
        return _knapsack(sizes, budget)
    leave_out = budget > sum(sizes) / 2
    left = sum(sizes) - budget if leave_out else budget
    chosen = [False] * len(sizes)
    for at, size in enumerate(sizes):
        if left > EXACT and 0 < size <= left - EXACT / 2:
            chosen[at] = True
            left -= size
    rest = [at for at, done in enumerate(chosen) if not done]
    if left <= EXACT:
        for at, take in zip(rest, _knapsack([sizes[at] for at in rest], left)):
            chosen[at] = take
    elif rest:
        # Only texts about as long as the whole rest remain: at most one of them fits.
        nearest = min(rest, key=lambda at: abs(sizes[at] - left))
        chosen[nearest] = abs(sizes[nearest] - left) < left
    return [size > 0 and take != leave_out for size, take in zip(sizes, chosen)]


def _knapsack(sizes: list[int], budget: float) -> list[bool]:
    """The nearest sum of all, by the counts of equally long documents, of which the first ones are taken."""
    goal = round(budget)
    counts = Counter(size for size in sizes if 0 < size <= 2 * goal)
    steps, reachable = [], [1]
    for length, count in sorted(counts.items()):
        share = 1
        while count:
            share = min(share, count)
            steps.append((length, share))
            reachable.append((reachable[-1] | reachable[-1] << length * share) & (1 << 2 * goal + 1) - 1)
            count, share = count - share, share * 2
    below = (reachable[-1] & (1 << goal + 1) - 1).bit_length() - 1
    above = reachable[-1] >> goal
    total = goal + (above & -above).bit_length() - 1 if above else below
    total = below if goal - below <= total - goal or total < goal else total
    wanted: Counter = Counter()
    for (length, share), before in zip(reversed(steps), reversed(reachable[:-1])):
        if not before >> total & 1:
            wanted[length] += share
            total -= length * share
    taken = []
    for size in sizes:
        taken.append(wanted[size] > 0)
        wanted[size] -= taken[-1]
    return taken


def mix_sources(documents: DataFrame, size: Column, order: Column, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3,
                name: str = "mix") -> DataFrame:
    """``documents`` with a struct column ``name`` of size, source_size, target and taken (words, repeats counted).

    ``size`` is a document's words, and ``order`` a seeded hash that differs between documents.
    Both are computed three times, so give them as stored columns if they are costly.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sized = documents.select(F.col("source"), size.cast("long").alias("size"), order.alias("order"))
    sources = sized.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"), F.ceil(F.count("*") / BUCKET_ROWS).alias("n_buckets"))
    targets = source_targets(sources, weights, max_repeats).withColumnRenamed("source", "of").checkpoint()
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")

    buckets = (sized.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of")))
               .groupBy("source", F.pmod("order", "n_buckets").alias("bucket")).agg(F.sum("size").alias("words")))
    part = F.floor(F.col("bucket") / COARSE)
    parts = (buckets.groupBy("source", part.alias("part")).agg(F.sum("words").alias("part_words"))
             .withColumn("before_part", F.sum("part_words").over(Window.partitionBy("source").orderBy("part")) - F.col("part_words")))
    parts = parts.select(F.col("source").alias("part_of"), "part", "before_part")
    cut = (buckets.withColumn("before_bucket", F.sum("words").over(Window.partitionBy("source", part).orderBy("bucket")) - F.col("words"))
           .join(parts, F.col("source").eqNullSafe(F.col("part_of")) & (part == F.col("part")))
           .withColumn("before", F.col("before_bucket") + F.col("before_part"))
           .join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of")))
           .where((F.col("before") <= rest) & (rest < F.col("before") + F.col("words")))
           .select(F.col("source").alias("cut_of"), F.col("bucket").alias("cut"), (rest - F.col("before")).alias("budget")))
    plans = (targets.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left")
             .select("of", F.struct("source_size", "target", "n_buckets", F.floor(F.col("target") / F.col("source_size")).alias("whole"),
                                    F.coalesce("cut", F.lit(-1)).alias("cut"), F.coalesce("budget", F.lit(0.0)).alias("budget")).alias("plan"))
             .checkpoint())

    of, plan, own = (unused_name(documents, stem) for stem in ("mix_of", "mix_plan", "mix_own"))
    planned = (documents.join(broadcast_if_small(plans.toDF(of, plan)), F.col("source").eqNullSafe(F.col(of)), "left").drop(of)
               .withColumn(own, F.struct(size.cast("long").alias("size"), order.alias("order"))))
    bucket = F.coalesce(F.pmod(F.col(f"{own}.order"), F.col(f"{plan}.n_buckets")), F.lit(-2))
    at_cut = F.coalesce(bucket == F.col(f"{plan}.cut"), F.lit(False))
    times = F.coalesce(F.col(f"{plan}.whole") + (bucket < F.col(f"{plan}.cut")).cast("long"), F.lit(0))
    flag = unused_name(documents, "mix_extra")

    def choose(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(pa.compute.struct_field(table[own], "order").to_numpy(), kind="stable")))
        sizes, budget = pa.compute.struct_field(table[own], "size").to_pylist(), table[plan][0]["budget"].as_py()
        return table.append_column(flag, pa.array(fit_budget(sizes, budget), pa.bool_()))

    schema = T.StructType([*planned.schema.fields, T.StructField(flag, T.BooleanType())])
    ends = planned.where(at_cut).groupBy("source").applyInArrow(choose, schema)
    result = planned.where(~at_cut).withColumn(flag, F.lit(False)).unionByName(ends)
    taken = (times + F.col(flag).cast("long")) * F.col(f"{own}.size")
    mix = F.struct(F.col(f"{own}.size").alias("size"), F.coalesce(f"{plan}.source_size", F.lit(0)).alias("source_size"),
                   F.coalesce(f"{plan}.target", F.lit(0.0)).alias("target"), taken.alias("taken"))
    return result.select(*[F.col(c) for c in documents.columns if c != name], mix.alias(name))


def seeded_order(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)
