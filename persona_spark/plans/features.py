"""Customer behaviour features, feature selection and scaling.

Features are computed from the long (customer, material) metrics table, so the plan does not
grow with the number of materials. Fitted scalers keep a handful of numbers per feature, the
way MLlib models do, and apply them as literals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ranking import exact_quantiles
from ..session import checkpoint_root

BUSINESS_FEATURES = ["total_sold_quantity", "foc_ratio", "total_sold_transactions"]
KEY = "customer_id"
TOP_N = 3


def feature_top_materials(metrics_all: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """The materials with the largest sold quantity over all customers, ties by smaller id."""
    totals = metrics_all.groupBy("material_id").agg(F.sum("total_sold_quantity").cast("bigint").alias("total_sold_quantity"))
    ranked = totals.orderBy(F.desc("total_sold_quantity"), F.asc("material_id")).limit(top_n)
    w = Window.orderBy(F.desc("total_sold_quantity"), F.asc("material_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "material_id", "total_sold_quantity")


def customer_features(metrics_all: DataFrame, top_n: int = TOP_N, period_col: str | None = None) -> DataFrame:
    """Per customer: totals, active materials, concentration, weighted and maximum free-goods
    ratio, average order size and the quantities of the overall top materials.

    With q, n, r the sold quantity, sold transactions and free-goods ratio (null as 0) of each
    material and Q = sum q: concentration = sum (q/Q)^2, weighted ratio = sum(r*q)/Q and average
    size = Q / sum n, each 0 when its denominator is 0. ``foc_ratio`` repeats the weighted
    ratio. The top-material table has at most ``top_n`` rows, so it is broadcast.
    With ``period_col`` the features are computed per customer and period.
    """
    keys = [KEY] + ([period_col] if period_col else [])
    # The metrics feed two branches, the top-material ranking and the per-customer sums. A
    # checkpoint of the few columns they use lets the source tables be scanned once for both.
    checkpoint_root(metrics_all.sparkSession)
    metrics_all = metrics_all.select(*keys, "material_id", "total_sold_quantity", "total_sold_transactions",
                                     "foc_ratio").checkpoint()
    q = F.col("total_sold_quantity")
    n = F.col("total_sold_transactions")
    r = F.coalesce(F.col("foc_ratio"), F.lit(0.0))
    top = F.broadcast(feature_top_materials(metrics_all, top_n).select("rank", "material_id"))
    rows = metrics_all.join(top, "material_id", "left")
    aggs = [
        F.sum(q).cast("bigint").alias("_Q"),
        F.sum(n).cast("bigint").alias("_N"),
        F.count_if(q > 0).cast("bigint").alias("active_materials_count"),
        F.sum(q.cast("double") * q.cast("double")).alias("_QQ"),
        F.sum(r * q.cast("double")).alias("_RQ"),
        F.max(r).alias("max_foc_ratio"),
    ]
    for i in range(1, top_n + 1):
        aggs.append(F.coalesce(F.sum(F.when(F.col("rank") == i, q)), F.lit(0)).cast("bigint").alias(f"top_{i}_material_quantity"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("rank") == i, n)), F.lit(0)).cast("bigint").alias(f"top_{i}_material_transactions"))
    g = rows.groupBy(*keys).agg(*aggs)
    Qd = F.col("_Q").cast("double")
    weighted = F.coalesce(F.try_divide(F.col("_RQ"), Qd), F.lit(0.0))
    out = [*keys,
           F.col("_Q").alias("total_sold_quantity"),
           F.col("_N").alias("total_sold_transactions"),
           "active_materials_count",
           F.coalesce(F.try_divide(F.col("_QQ"), Qd * Qd), F.lit(0.0)).alias("material_concentration"),
           weighted.alias("weighted_avg_foc_ratio"),
           weighted.alias("foc_ratio"),
           "max_foc_ratio",
           F.coalesce(F.try_divide(Qd, F.col("_N").cast("double")), F.lit(0.0)).alias("avg_transaction_size")]
    for i in range(1, top_n + 1):
        out += [f"top_{i}_material_quantity", f"top_{i}_material_transactions"]
    return g.select(*out)


# --------------------------------------------------------------------------- selection

def select_business(features: DataFrame) -> DataFrame:
    """customer_id, then sold quantity, free-goods ratio and sold transactions, in that order."""
    missing = [c for c in BUSINESS_FEATURES if c not in features.columns]
    if missing:
        raise ValueError(f"missing business features: {', '.join(missing)}")
    return features.select(KEY, *BUSINESS_FEATURES)


def feature_candidates(features: DataFrame) -> list[str]:
    """Numeric columns that are not ids (``id`` or ``*_id``)."""
    return [f.name for f in features.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name != "id" and not f.name.endswith("_id")]


def select_variance(features: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Candidates whose population variance (nulls as 0) exceeds ``threshold``, in one aggregate."""
    cands = feature_candidates(features)
    variances = features.select(*[F.var_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in cands])
    rows = variances.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).alias("variance"))
        for i, c in enumerate(cands)])).alias("v")).select("v.*")
    return rows.where(F.col("variance") > threshold)


def select_hybrid(features: DataFrame, threshold: float = 0.01, limit: int = 10) -> DataFrame:
    """The business features, then variance-selected others in candidate order, first ``limit``."""
    select_business(features)
    chosen = [r["column_name"] for r in select_variance(features, threshold).orderBy("position").collect()]
    names = list(BUSINESS_FEATURES) + [c for c in chosen if c not in BUSINESS_FEATURES]
    names = names[:limit]
    spark = features.sparkSession
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(names)], "rank int, column_name string")


# --------------------------------------------------------------------------- scaling

@dataclass
class Scaler:
    """A fitted scaler: ``(x - centre) / scale`` per feature."""

    features: list[str]
    centres: list[float]
    scales: list[float]
    method: str = "standard"
    extra: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = [KEY] if keep is None else keep
        cols = [((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(c)
                for c, m, s in zip(self.features, self.centres, self.scales)]
        return df.select(*keep, *cols)

    def inverse(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = [KEY] if keep is None else keep
        cols = [(F.col(c) * F.lit(s) + F.lit(m)).alias(c) for c, m, s in zip(self.features, self.centres, self.scales)]
        return df.select(*keep, *cols)

    def to_rows(self) -> list[tuple]:
        return [(i, c, float(m), float(s), self.method) for i, (c, m, s) in
                enumerate(zip(self.features, self.centres, self.scales))]

    @staticmethod
    def from_rows(rows) -> "Scaler":
        rows = sorted(rows, key=lambda r: r[0])
        return Scaler([r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows], rows[0][4] if rows else "standard")


SCALER_SCHEMA = "position int, feature string, centre double, scale double, method string"


def fit_standard(df: DataFrame, features: list[str] | None = None) -> Scaler:
    """Mean and population deviation per feature (nulls as 0); a zero deviation becomes 1."""
    features = features or BUSINESS_FEATURES
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    row = df.select(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
                    *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(x)]).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(features))]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(features))]
    return Scaler(list(features), means, stds, "standard")


def fit_robust(df: DataFrame, features: list[str] | None = None) -> Scaler:
    """Median and interquartile range per feature (interpolated, exact); a zero IQR becomes 1."""
    features = features or BUSINESS_FEATURES
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    q = {(r["column_name"], r["p"]): r["value"] for r in exact_quantiles(filled, features, [0.25, 0.5, 0.75]).collect()}
    med, scale = [], []
    for c in features:
        m = q.get((c, 0.5))
        lo, hi = q.get((c, 0.25)), q.get((c, 0.75))
        iqr = (hi - lo) if lo is not None and hi is not None else 0.0
        med.append(float(m) if m is not None else 0.0)
        scale.append(float(iqr) if iqr else 1.0)
    return Scaler(list(features), med, scale, "robust")
