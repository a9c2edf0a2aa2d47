"""Mixing sources to target weights, with DataFrame functions only.

Words are counted per source, each source gets a target by its weight, and the
target over the source's size is its repetition rate. A document is emitted
floor(rate) times, and once more when its hash draw falls under the rate's
fraction.

The draw is a hash of the document's id in 1,024 steps. A source of few or very
unequal documents would miss its target by chance, so its cut is the step at which
the words drawn come nearest to the fraction, found from the words per step
(1,024 sums a source at most). In a large source that cut is the fraction itself.

Null sources form a source of their own. Null texts have size 0. Repeated rows draw
alike. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.words import WORD_PATTERN

DRAW_STEPS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    Targets sum to ``share`` of all words in proportion to the weights, which sources
    take in turn in code-point order. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. Sources are taken by rising ratio of
    that limit to weight: one is full if the level that the rest would share reaches it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (per_source
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("level", left_words / left_weight)
            .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
            .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit"))
                    .otherwise(F.least("limit", F.col("shared") * F.col("weight"))).alias("target")))


def _draw(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(DRAW_STEPS)).cast("int")


def source_rates(sizes: DataFrame, id_col: str, weights: tuple[float, ...], share: float, most: float,
                 seed: int) -> DataFrame:
    """``source_targets`` with ``whole`` (copies that every document gets) and ``cut`` (draws below it add one)."""
    targets = (source_targets(sizes, weights, share, most)
               .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
               .withColumn("whole", F.floor("rate"))
               .withColumn("wanted", (F.col("rate") - F.col("whole")) * F.col("source_size")))
    steps = sizes.groupBy(F.col("source").alias("of"), _draw(id_col, seed).alias("step")).agg(F.sum("size").alias("words"))
    rising = Window.partitionBy("of").orderBy("step")
    # each step is a possible cut below it (its words excluded) or above it (included)
    cuts = (steps.withColumn("above", F.sum("words").over(rising))
            .select("of", F.explode(F.array(
                F.struct((F.col("above") - F.col("words")).alias("drawn"), F.col("step").alias("cut")),
                F.struct(F.col("above").alias("drawn"), (F.col("step") + 1).alias("cut")))).alias("c")))
    best = (cuts.join(targets, F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of").agg(F.min(F.struct(F.abs(F.col("c.drawn") - F.col("wanted")), "c.cut")).alias("b"))
            .select("of", F.col("b.cut").alias("cut")))
    return (targets.join(best, F.col("of").eqNullSafe(F.col("source")))
            .select("source", "source_size", "target", "whole", "cut"))


def copies(rows: DataFrame, rates: DataFrame, id_col: str, source_col: str, seed: int) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies`` of their source's rates."""
    drawn = (_draw(id_col, seed) < F.col("_rate.cut")).cast("long")
    named = rates.select(F.struct("source", "source_size", "target", "whole", "cut").alias("_rate"))
    return (rows.join(named, F.col(source_col).eqNullSafe(F.col("_rate.source")))
            .select(*[rows[f"`{c}`"] for c in rows.columns],
                    F.col("_rate.source_size").alias("_source_size"), F.col("_rate.target").alias("_target"),
                    (F.col("_rate.whole") + drawn).alias("_copies")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                    seed: int = 17) -> DataFrame:
    """The documents as the mix holds them: each row as often as it is taken, columns unchanged."""
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    rates = source_rates(sizes, "id", weights, share, most, seed)
    taken = copies(docs, rates, id_col, source_col, seed)
    return (taken.filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
