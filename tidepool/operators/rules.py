"""Association rules between items that are held together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def association_rules(baskets: DataFrame, min_support: Fraction, min_confidence: Fraction) -> DataFrame:
    """Rules from a set of items to one more: antecedent (sorted), consequent, together, confidence, lift.

    ``baskets`` have ``items``, an array of distinct items; empty ones count. Item
    sets of any size are mined with parallel FP-growth. Both limits are inclusive
    and are applied to whole counts, since a limit such as 0.01 times the number
    of baskets is not exact in floating point.
    """
    total = baskets.count()
    least = max(1, ceil(min_support * total))
    # Half a basket below the least count, so that rounding can't move the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1)).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    # Each frequent set gives one rule for each of its items.
    split = sets.where(F.size("items") > 1).select(F.explode("items").alias("consequent"), "items", F.col("n").alias("together"))
    rules = split.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    held = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent"))
    exact = rules.join(held, "antecedent").where(
        F.col("together") * min_confidence.denominator >= F.col("n_antecedent") * min_confidence.numerator
    )
    confidence = F.col("together") / F.col("n_antecedent")
    return exact.join(alone, "consequent").select(
        "antecedent", "consequent", "together", confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"),
    )
