"""Cluster profiles, persona naming, persona KPIs and the saved segmentation model.

Cluster-level tables have k rows, so the sequential naming rule runs on their collected rows;
customer-level data stays in DataFrames and is labelled with the model's literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import ratio
from ..operators import clustering as km
from .features import Scaler, SCALER_SCHEMA
from .warehouse import FOC, SALES

KEY = "customer_id"
PERSONAS = ("Champions", "Loyalists", "Potentials")
NOT_ACTIVE = "Not Active"

MEAN_FEATURES = ["total_sold_quantity", "total_sold_transactions", "active_materials_count",
                 "material_concentration", "weighted_avg_foc_ratio", "max_foc_ratio", "avg_transaction_size"]

# Profiled features and whether a high value is good ("high") or bad ("low").
FEATURE_PRIORITIES = [("total_sold_quantity", "high"), ("weighted_avg_foc_ratio", "low"),
                      ("total_sold_transactions", "high"), ("active_materials_count", "high"),
                      ("avg_transaction_size", "high")]

# Descriptions and strategies shown for each persona.
PERSONA_TEXT = {
    "Champions": ("High-volume, frequent buyers with low reliance on free goods.",
                  "Retain with loyalty programmes and early access; protect margins."),
    "Loyalists": ("Steady customers with regular orders of moderate size.",
                  "Grow basket size with cross-selling and volume incentives."),
    "Potentials": ("Smaller or irregular buyers, often relying on free goods.",
                   "Activate with targeted offers and reduce free-goods dependency."),
}
GENERIC_TEXT = ("Customers grouped by similar purchasing behaviour.", "Review the segment and define an approach.")


def cluster_name(c: F.Column) -> F.Column:
    return F.concat(F.lit("Cluster "), c.cast("string"))


# --------------------------------------------------------------------------- cluster profiles

def cluster_means(labelled_features: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per non-empty cluster: size, unrounded share of customers and member means (nulls as 0)."""
    features = features or MEAN_FEATURES
    total = labelled_features.select(F.count(F.lit(1))).scalar()
    aggs = [F.count(F.lit(1)).alias("customer_count")]
    aggs += [F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"mean_{c}") for c in features]
    g = labelled_features.groupBy("cluster").agg(*aggs)
    return g.select(F.col("cluster").cast("int"), "customer_count",
                    (F.col("customer_count") / total).alias("share"), *[f"mean_{c}" for c in features])


def cluster_ranks(means: DataFrame, priorities: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rank clusters per feature (1 = largest; ties by smaller id) and grade by priority."""
    priorities = priorities or FEATURE_PRIORITIES
    long = means.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("value"), F.lit(p).alias("priority"))
        for f, p in priorities])).alias("r")).select("cluster", "r.*")
    w = Window.partitionBy("feature").orderBy(F.desc("value"), F.asc("cluster"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    high = F.when(F.col("rank") == 1, "Excellent").when(F.col("rank") == 2, "Good").otherwise("Needs Improvement")
    low = F.when(F.col("rank") == 1, "Needs Improvement").when(F.col("rank") == 2, "Good").otherwise("Excellent")
    return ranked.select("cluster", "feature", "value", "rank", "priority",
                         F.when(F.col("priority") == "high", high).otherwise(low).alias("performance"))


def business_indicators(means: DataFrame) -> DataFrame:
    """Purchase efficiency, product diversity and free-goods dependency from fixed thresholds."""
    size = F.col("mean_avg_transaction_size")
    mats = F.col("mean_active_materials_count")
    foc = F.col("mean_weighted_avg_foc_ratio")
    return means.select(
        "cluster",
        F.when(size > 100, "High").when(size > 50, "Medium").otherwise("Low").alias("purchase_efficiency"),
        F.when(mats > 5, "High").when(mats > 2, "Medium").otherwise("Low").alias("product_diversity"),
        F.when(foc < 0.1, "Low").when(foc < 0.3, "Medium").otherwise("High").alias("foc_dependency"))


def name_clusters(rows: list[dict]) -> list[tuple[int, str, int, int]]:
    """The sequential naming rule over clusters (dicts with cluster, size, v, l, f ranks).

    Clusters are visited by id; each candidate changes only on strict improvement. Champion:
    highest (4-v)+l+(4-f). Loyalist: highest size+(4-v)+(4-f), skipping the current champion
    candidate. Potential: lowest l. Names go to the candidates in that order if still
    unnamed; any other cluster becomes Loyalists when there is none yet, else Potentials.
    Returns (cluster, persona, champion_score, loyalist_score).
    """
    rows = sorted(rows, key=lambda r: r["cluster"])
    champ = loyal = pot = None
    best_c = best_l = best_p = None
    scores = {}
    for r in rows:
        cs = (4 - r["v"]) + r["l"] + (4 - r["f"])
        ls = r["size"] + (4 - r["v"]) + (4 - r["f"])
        scores[r["cluster"]] = (cs, ls)
        if best_c is None or cs > best_c:
            best_c, champ = cs, r["cluster"]
        if r["cluster"] != champ and (best_l is None or ls > best_l):
            best_l, loyal = ls, r["cluster"]
        if best_p is None or r["l"] < best_p:
            best_p, pot = r["l"], r["cluster"]
    names: dict[int, str] = {}
    if champ is not None:
        names[champ] = "Champions"
    if loyal is not None and loyal not in names:
        names[loyal] = "Loyalists"
    if pot is not None and pot not in names:
        names[pot] = "Potentials"
    for r in rows:
        if r["cluster"] not in names:
            names[r["cluster"]] = "Loyalists" if "Loyalists" not in names.values() else "Potentials"
    return [(r["cluster"], names[r["cluster"]], scores[r["cluster"]][0], scores[r["cluster"]][1]) for r in rows]


def persona_assign(means: DataFrame) -> DataFrame:
    """Persona per cluster from its ranks on sold quantity, weighted FOC, transactions and size."""
    ranks = cluster_ranks(means)
    feats = {"total_sold_quantity": "v", "weighted_avg_foc_ratio": "l", "total_sold_transactions": "f"}
    got: dict[int, dict] = {}
    for r in means.select("cluster", "customer_count").collect():
        got[r["cluster"]] = {"cluster": r["cluster"], "size": r["customer_count"], "v": 3, "l": 3, "f": 3}
    for r in ranks.where(F.col("feature").isin(list(feats))).collect():
        got[r["cluster"]][feats[r["feature"]]] = r["rank"]
    spark = means.sparkSession
    return spark.createDataFrame(name_clusters(list(got.values())),
                                 "cluster int, persona string, champion_score int, loyalist_score bigint")


def persona_map_of(assigned: DataFrame) -> dict[int, str]:
    return {r["cluster"]: r["persona"] for r in assigned.collect()}


def apply_persona_map(labels: DataFrame, mapping: dict[int, str]) -> DataFrame:
    """persona = the mapped name of the cluster, or 'Cluster <id>' when unmapped."""
    if mapping:
        m = F.create_map(*[x for c, p in sorted(mapping.items()) for x in (F.lit(int(c)), F.lit(p))])
        named = F.coalesce(F.try_element_at(m, F.col("cluster")), cluster_name(F.col("cluster")))
    else:
        named = cluster_name(F.col("cluster"))
    return labels.withColumn("persona", named)


def persona_profiles(assigned: DataFrame, means: DataFrame) -> DataFrame:
    """One profile per persona from its first (smallest) cluster, with fixed texts."""
    ind = business_indicators(means).join(means.select("cluster", F.col("customer_count").alias("size")), "cluster")
    first = assigned.groupBy("persona").agg(F.min("cluster").alias("first_cluster"))
    texts = means.sparkSession.createDataFrame([(p, d, s) for p, (d, s) in PERSONA_TEXT.items()],
                                               "persona string, description string, strategy string")
    out = (first.join(ind, first["first_cluster"] == ind["cluster"]).drop("cluster")
           .join(F.broadcast(texts), "persona", "left"))
    return out.select("persona", F.col("first_cluster").cast("int"), F.col("size").cast("bigint"),
                      "purchase_efficiency", "product_diversity", "foc_dependency",
                      F.coalesce("description", F.lit(GENERIC_TEXT[0])).alias("description"),
                      F.coalesce("strategy", F.lit(GENERIC_TEXT[1])).alias("strategy"))


def persona_kpis(features_with_persona: DataFrame) -> DataFrame:
    """Per persona: size, sold quantity sum and mean, mean FOC ratio, transactions, materials, share."""
    total = features_with_persona.select(F.count(F.lit(1))).scalar()
    return features_with_persona.groupBy("persona").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_sold_quantity").cast("bigint").alias("total_quantity"),
        F.avg("total_sold_quantity").alias("avg_quantity"),
        F.avg("weighted_avg_foc_ratio").alias("avg_foc_ratio"),
        F.avg("total_sold_transactions").alias("avg_transactions"),
        F.avg("active_materials_count").alias("avg_active_materials"),
    ).withColumn("customer_share", F.col("customer_count") / total)


def persona_sales_share(features_with_persona: DataFrame) -> DataFrame:
    """Per persona: customers, volume, mean FOC ratio, sales and customer shares, standard order."""
    g = features_with_persona.groupBy("persona").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_sold_quantity").cast("bigint").alias("volume"),
        F.avg("weighted_avg_foc_ratio").alias("avg_foc_ratio"))
    # One row per persona: a handful of rows, so an unpartitioned window is fine here.
    everything = Window.partitionBy()
    std = F.when(F.col("persona") == "Champions", 1).when(F.col("persona") == "Loyalists", 2) \
        .when(F.col("persona") == "Potentials", 3)
    g = g.withColumn("_std", std)
    g = g.withColumn("_other", F.when(F.col("_std").isNull(),
                                      F.dense_rank().over(Window.partitionBy(F.col("_std").isNull()).orderBy("persona"))))
    return g.select(
        "persona", F.coalesce(F.col("_std"), F.col("_other") + 3).cast("int").alias("sort_order"),
        "customer_count", "volume", "avg_foc_ratio",
        F.try_divide(F.col("volume").cast("double"), F.sum("volume").over(everything).cast("double")).alias("sales_share"),
        (F.col("customer_count") / F.sum("customer_count").over(everything)).alias("customer_share")
    ).orderBy("sort_order")


# --------------------------------------------------------------------------- model

@dataclass
class SegmentationModel:
    """A fitted segmentation: scaler, centres in scaled space and persona names."""

    scaler: Scaler
    centres: list[list[float]]
    personas: dict[int, str] = field(default_factory=dict)
    metadata: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def label(self, features: DataFrame) -> DataFrame:
        """(customer_id, cluster, distance) of each row, scored with the frozen parameters."""
        pts = km.as_points(self.scaler.transform(features), self.features)
        return km.assign(pts, self.centres)

    def predict(self, features: DataFrame) -> DataFrame:
        """(customer_id, cluster, persona, distance)."""
        labelled = apply_persona_map(self.label(features), self.personas)
        return labelled.select(KEY, "cluster", "persona", "distance")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as small Parquet tables under ``path``."""
        spark.createDataFrame(self.scaler.to_rows(), SCALER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        spark.createDataFrame([(j, [float(v) for v in c]) for j, c in enumerate(self.centres)],
                              "cluster int, centre array<double>").coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")
        spark.createDataFrame([(int(c), p) for c, p in sorted(self.personas.items())] or [],
                              "cluster int, persona string").coalesce(1).write.mode("overwrite").parquet(f"{path}/personas")
        spark.createDataFrame([(k, str(v)) for k, v in sorted(self.metadata.items())] or [],
                              "key string, value string").coalesce(1).write.mode("overwrite").parquet(f"{path}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SegmentationModel":
        scaler = Scaler.from_rows([tuple(r) for r in spark.read.parquet(f"{path}/scaler").collect()])
        centres = [list(r["centre"]) for r in sorted(spark.read.parquet(f"{path}/centres").collect(), key=lambda r: r["cluster"])]
        personas = {r["cluster"]: r["persona"] for r in spark.read.parquet(f"{path}/personas").collect()}
        meta = {r["key"]: r["value"] for r in spark.read.parquet(f"{path}/metadata").collect()}
        return SegmentationModel(scaler, centres, personas, meta)


def business_kpis(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Customer retention, volume per active customer and share of Champions, per calendar month.

    ``transactions`` are unified rows, of which the valid sales count; ``history`` has a persona per
    customer and period_key. Months without sales between the first and the last are listed too.
    """
    active = (transactions.where("is_valid AND transaction_type = 'sales'").groupBy("customer_id", F.col("transaction_date").alias("month"))
              .agg(F.sum("quantity").alias("quantity")))
    before = active.select("customer_id", F.add_months("month", 1).alias("month"), F.lit(1).alias("retained"))
    monthly = active.join(before, ["customer_id", "month"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count("retained").alias("retained"), F.sum("quantity").alias("quantity"))
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    former = monthly.select(F.add_months("month", 1).alias("month"), F.col("active").alias("former"))
    shares = history.groupBy("period_key").agg((F.count_if(F.col("persona") == PERSONAS[0]) / F.count("persona")).alias("champion_share"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (months.join(monthly, "month", "left").join(former, "month", "left")
            .withColumn("period_key", (F.year("month") * 100 + F.month("month")).cast("int")).join(shares, "period_key", "left")
            .select("period_key", number("active").alias("active_customers"), number("retained").alias("retained_customers"),
                    (number("retained") / F.col("former")).alias("retention_rate"), number("quantity").alias("sold_quantity"),
                    (F.col("quantity") / F.col("active")).alias("quantity_per_customer"), "champion_share"))


def sales_dashboard(customers: DataFrame, transactions: DataFrame, history: DataFrame, month: int) -> DataFrame:
    """Per customer as of ``month`` (yyyymm): persona, last purchase, sales of two years and free goods.

    The recent year is the 12 months ending with ``month``, the prior one the 12 before; later transactions are
    ignored. ``sales_change`` is null unless prior sales are positive, ``recent_foc_ratio`` when the recent quantities add up to 0.
    Transactions are added up before the join, so customers without any keep their row.
    """
    number = lambda period: F.floor(period / 100) * 12 + period % 100  # months, counted through
    ago = number(F.lit(month)) - number(F.col("period_key"))
    sold, free = F.col("transaction_type") == SALES, F.col("transaction_type") == FOC

    def total(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("quantity"))), F.lit(0)).cast("bigint").alias(name)

    sums = transactions.where(F.col("period_key") <= month).groupBy("customer_id").agg(
        F.max(F.when(sold, F.col("period_key"))).cast("int").alias("last_sale_period"),
        total(sold & (ago < 12), "recent_sold_quantity"), total(sold & ago.between(12, 23), "prior_sold_quantity"),
        total(free & (ago < 12), "recent_foc_quantity"))
    recent, prior, foc = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("recent_sold_quantity", "prior_sold_quantity", "recent_foc_quantity"))
    now = history.where(F.col("period_key") == month).select("customer_id", "persona")
    return customers.join(sums, "customer_id", "left").join(now, "customer_id", "left").select(
        "customer_id", "full_name", "country_std", F.coalesce("persona", F.lit(NOT_ACTIVE)).alias("persona"), "last_sale_period",
        (number(F.lit(month)) - number(F.col("last_sale_period"))).cast("int").alias("months_since_last_sale"),
        recent.alias("recent_sold_quantity"), prior.alias("prior_sold_quantity"),
        F.when(prior > 0, ratio(recent - prior, prior)).alias("sales_change"),
        foc.alias("recent_foc_quantity"), ratio(foc, recent + foc).alias("recent_foc_ratio"))
