"""Exact quantiles per key that never bring all values of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(values: DataFrame, key: str, value: str, percents: dict[str, int],
                    width: float) -> DataFrame:
    """The smallest value of each ``key`` with at least so many per cent of its values at or below
    it, in a column for each name in ``percents``. NULLs are left out, and keys without any value.

    Equal values are counted first. The counts are added up over ranges of ``width``, which tells in
    which range each quantile lies; only there are values put in order. Choose a ``width`` that cuts
    the values of a key into some hundred ranges.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("__v")).agg(
        F.count(F.lit(1)).alias("__n")).withColumn("__range", F.floor(F.col("__v") / width))
    ranges = counts.groupBy(key, "__range").agg(F.sum("__n").alias("__in"))
    upwards = Window.partitionBy(key).orderBy("__range")
    sums = ranges.select(key, "__range", "__in", F.sum("__in").over(upwards).alias("__to"),
                         F.sum("__in").over(Window.partitionBy(key)).alias("__all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent"))
                                 for name, p in percents.items()]))
    rank = F.greatest(F.lit(1), F.expr("(__all * __q.percent + 99) div 100"))
    places = (sums.withColumn("__q", wanted).withColumn("__rank", rank)
                  .filter((F.col("__rank") <= F.col("__to"))
                          & (F.col("__rank") > F.col("__to") - F.col("__in")))
                  .select(key, "__range", "__q.name",
                          (F.col("__rank") - F.col("__to") + F.col("__in")).alias("__rank")))
    in_range = Window.partitionBy(key, "__range").orderBy("__v")
    ordered = counts.join(places.select(key, "__range").distinct(), [key, "__range"], "left_semi") \
                    .withColumn("__upto", F.sum("__n").over(in_range))
    found = ordered.join(places, [key, "__range"]).filter(F.col("__upto") >= F.col("__rank"))
    return found.groupBy(key).agg(*[F.min(F.when(F.col("name") == name, F.col("__v"))).alias(name)
                                    for name in percents])
