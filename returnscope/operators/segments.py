"""Group buyers by how they buy and return."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.session import cut_lineage

# Figures of the customer profile; the first three are heavy-tailed and enter
# by the logarithm of one more than their value.
COUNTED = ["total_orders", "total_spent", "total_refund"]
FIGURES = [*COUNTED, "return_rate", "avg_rating"]
STARTS = 6
ROUNDS = 60


def scaled_features(profile: DataFrame) -> DataFrame:
    """``customer_unique_id``, the profile figures and ``features``: the same
    figures with mean 0 and standard deviation 1 over all people (0 if all are
    equal). An unknown rating counts as the mean of the others."""
    values = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in COUNTED}
    values |= {c: F.col(c).cast("double") for c in FIGURES if c not in COUNTED}
    rows = cut_lineage(profile.select("customer_unique_id", *FIGURES,
                                      *[v.alias(f"_{c}") for c, v in values.items()]))
    # The mean in place of a missing value leaves the mean and narrows the spread.
    stats = rows.agg(*[F.avg(f"_{c}").alias(f"mean_{c}") for c in FIGURES],
                     *[F.sqrt(F.var_pop(f"_{c}") * F.count(f"_{c}") / F.count(F.lit(1))).alias(f"spread_{c}")
                       for c in FIGURES]).first()
    scaled = []
    for c in FIGURES:
        mean, spread = stats[f"mean_{c}"] or 0.0, stats[f"spread_{c}"] or 0.0
        flat = spread <= 1e-9 * (1 + abs(mean))
        scaled.append((F.lit(0.0) if flat else F.coalesce((F.col(f"_{c}") - mean) / spread, F.lit(0.0)))
                      .alias(f"_{c}"))
    scaled = rows.select("customer_unique_id", *FIGURES, *scaled)
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in FIGURES], outputCol="features")
    return assembler.transform(scaled).select("customer_unique_id", *FIGURES, "features")


def customer_segments(profile: DataFrame, k: int = 4, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """``customer_unique_id, segment``, and a summary per segment: people and the
    average of each profile figure used.

    The best of several k-means runs counts. Segments are numbered from 1 by
    rising mean return rate. Up to ``k`` different people have a segment each; an empty profile gives no rows."""
    people = cut_lineage(scaled_features(profile))
    if people.isEmpty():
        nobody = people.withColumn("segment", F.lit(0))
        return nobody.select("customer_unique_id", "segment"), _summary(nobody)
    point = vector_to_array("features")
    kinds = [r["point"] for r in people.select(point.alias("point")).distinct().limit(k + 1).collect()]
    if len(kinds) <= k:
        known = F.array(*[F.array(*map(F.lit, kind)) for kind in kinds])
        found = people.withColumn("prediction", F.array_position(known, point))
    else:
        models = [KMeans(k=k, seed=seed, maxIter=ROUNDS, tol=1e-5).fit(people) for seed in range(starts)]
        best = min(models, key=lambda model: (model.summary.clusterSizes.count(0) + k - len(
            model.summary.clusterSizes), model.summary.trainingCost))
        found = cut_lineage(best.transform(people))
    order = [r["prediction"] for r in found.groupBy("prediction").agg(
        F.avg("return_rate").alias("rate")).orderBy("rate", "prediction").collect()]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")).cast("int")
    numbered = found.withColumn("segment", number)
    return numbered.select("customer_unique_id", "segment"), _summary(numbered)


def _summary(people: DataFrame) -> DataFrame:
    return people.groupBy("segment").agg(
        F.count(F.lit(1)).alias("people"), *[F.avg(c).alias(f"avg_{c}") for c in FIGURES])
