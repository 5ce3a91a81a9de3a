"""Segmentation jobs: clustering, cluster metrics, personas, prediction and the saved model.

The scaled customer points are checkpointed once per job (to the session's checkpoint folder)
so the iterative fits reuse them without recomputing the warehouse plan or depending on
cached blocks that a lost executor would take with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as km
from ..plans import features as feat
from ..plans import personas as pz
from ..plans import warehouse as wh
from ..session import checkpoint_root, work_dir
from . import inputs

KEY = "customer_id"
DEFAULT_K = 3
ROUNDS = 20
K_RANGE = list(range(2, 8))


class Prepared:
    """Customer features, business features, the fitted standard scaler and scaled points."""

    def __init__(self, spark: SparkSession, base_dir: str, features: DataFrame | None = None):
        checkpoint_root(spark)
        self.features = features if features is not None else inputs.features(spark, base_dir)
        self.features = self.features.checkpoint()
        self.business = feat.select_business(self.features)
        self.scaler = feat.fit_standard(self.business)
        self.scaled = self.scaler.transform(self.business)
        self.points = km.as_points(self.scaled, self.scaler.features).checkpoint()
        self.dim = len(self.scaler.features)

    def labelled(self, centres: list[list[float]]) -> DataFrame:
        """(customer_id, x, cluster, distance) for the given centres."""
        return self.points.join(km.assign(self.points, centres), KEY)


def _fixed(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, rounds: int = ROUNDS):
    prep = Prepared(spark, base_dir)
    fit = km.fit_fixed_rounds(prep.points, [k], rounds)[k]
    return prep, fit, prep.labelled(fit.centres)


# --------------------------------------------------------------------------- fits

def kmeans_fixed_rounds(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, rounds: int = ROUNDS) -> DataFrame:
    _, _, lab = _fixed(spark, base_dir, k, rounds)
    return lab.select(KEY, "cluster", "distance")


def kmeans_fit(spark: SparkSession, base_dir: str, k: int | None = None, n_starts: int = 10, seed: int = 42) -> DataFrame:
    prep = Prepared(spark, base_dir)
    if k is None:
        # The sweep fits every k with the same seeds; the chosen k's fit is reused as is.
        fits = km.fit_kmeans(prep.points, K_RANGE, n_starts, seed)
        k = _chosen_k(_sweep_rows(prep, K_RANGE, n_starts, seed, fits))
        fit = fits[k]
    else:
        fit = km.fit_kmeans(prep.points, [k], n_starts, seed)[k]
    return prep.labelled(fit.centres).select(KEY, "cluster", "distance")


def _sweep_rows(prep: Prepared, ks: list[int], n_starts: int, seed: int, fits: dict | None = None) -> list[tuple]:
    """(k, inertia, silhouette, Calinski-Harabasz) per k; every k's labels are scored together."""
    fits = fits or km.fit_kmeans(prep.points, ks, n_starts, seed)
    cols = [f"cluster_{k}" for k in ks]
    labelled = prep.points.select(KEY, "x", *[km.nearest(F.col("x"), fits[k].centres)["cluster"].cast("int").alias(c)
                                              for k, c in zip(ks, cols)]).checkpoint()
    _, sils = km.silhouettes(labelled, cols)
    chs = km.calinski_harabasz_many(labelled, cols, prep.dim)
    return [(k, float(fits[k].inertia), sils[i], chs[i]) for i, k in enumerate(ks)]


def _chosen_k(rows: list[tuple]) -> int:
    defined = [r for r in rows if r[2] is not None]
    if defined:
        return max(defined, key=lambda r: (r[2], -r[0]))[0]
    if len(rows) >= 3:
        return km.elbow([r[0] for r in rows], [r[1] for r in rows])[0]
    return 3


def k_sweep(spark: SparkSession, base_dir: str, ks: list[int] | None = None, n_starts: int = 10, seed: int = 42) -> DataFrame:
    ks = ks or K_RANGE
    prep = Prepared(spark, base_dir)
    rows = _sweep_rows(prep, ks, n_starts, seed)
    chosen = _chosen_k(rows)
    return spark.createDataFrame([(k, i, s, c, k == chosen) for k, i, s, c in rows],
                                 "k int, inertia double, silhouette double, calinski_harabasz double, chosen boolean")


# --------------------------------------------------------------------------- metrics of the fixed clustering

def kmeans_inertia(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    prep, _, lab = _fixed(spark, base_dir, k)
    return spark.createDataFrame([(k, km.inertia(lab, prep.dim))], "k int, inertia double")


def silhouette(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    _, _, lab = _fixed(spark, base_dir, k)
    n, s = km.silhouette(lab)
    return spark.createDataFrame([(k, n, s)], "k int, n_points bigint, silhouette double")


def silhouette_sampled(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, cap: int = 2000, seed: int = 42) -> DataFrame:
    _, _, lab = _fixed(spark, base_dir, k)
    n, m, s = km.silhouette_sampled(lab, cap, seed)
    return spark.createDataFrame([(k, n, m, s)], "k int, n_points bigint, sample_size bigint, silhouette double")


def calinski_harabasz(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    prep, _, lab = _fixed(spark, base_dir, k)
    return spark.createDataFrame([(k, km.calinski_harabasz(lab, prep.dim))], "k int, calinski_harabasz double")


def cluster_quality(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    prep, _, lab = _fixed(spark, base_dir, k)
    lab = lab.checkpoint()
    n, s = km.silhouette(lab)
    return spark.createDataFrame(
        [(k, n, km.inertia(lab, prep.dim), s, km.calinski_harabasz(lab, prep.dim), km.quality_grade(s))],
        "k int, n_points bigint, inertia double, silhouette double, calinski_harabasz double, grade string")


def elbow_point(spark: SparkSession, base_dir: str, ks: list[int] | None = None) -> DataFrame:
    ks = ks or K_RANGE
    prep = Prepared(spark, base_dir)
    fits = km.fit_fixed_rounds(prep.points, ks, ROUNDS)
    inert = [km.inertia(prep.labelled(fits[k].centres), prep.dim) for k in ks]
    k, d = km.elbow(ks, inert)
    return spark.createDataFrame([(k, d)], "elbow_k int, max_second_difference double")


def cluster_profile(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    prep, _, lab = _fixed(spark, base_dir, k)
    stats = km.cluster_stats(lab, prep.dim)
    centre = km._centre_of(stats)
    dist = lab.select("cluster", F.sqrt(F.aggregate(F.zip_with("x", centre, lambda a, b: (a - b) * (a - b)),
                                                    F.lit(0.0), lambda acc, v: acc + v)).alias("d"))
    dists = dist.groupBy("cluster").agg(F.avg("d").alias("avg_d"))
    total = prep.business.count()
    orig = (prep.business.join(lab.select(KEY, "cluster"), KEY).groupBy("cluster")
            .agg(*[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in feat.BUSINESS_FEATURES],
                 F.count(F.lit(1)).alias("customer_count")))
    return orig.join(dists, "cluster").select(
        F.col("cluster").cast("int"), *feat.BUSINESS_FEATURES, "customer_count",
        F.bround(F.col("customer_count") * 100.0 / total, 1).alias("pct_customers"),
        F.bround(F.when(F.col("customer_count") > 1, F.col("avg_d")).otherwise(0.0), 3).alias("avg_distance"))


def _labelled_features(spark: SparkSession, base_dir: str, k: int = DEFAULT_K):
    prep, fit, lab = _fixed(spark, base_dir, k)
    lf = prep.features.join(lab.select(KEY, "cluster"), KEY)
    return prep, fit, lf


def cluster_means(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    _, _, lf = _labelled_features(spark, base_dir, k)
    return pz.cluster_means(lf)


def cluster_ranks(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return pz.cluster_ranks(cluster_means(spark, base_dir, k))


def business_indicators(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return pz.business_indicators(cluster_means(spark, base_dir, k))


def persona_assign(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return pz.persona_assign(cluster_means(spark, base_dir, k))


def persona_manual_map(spark: SparkSession, base_dir: str, mapping: dict[int, str] | None = None,
                       k: int = DEFAULT_K) -> DataFrame:
    mapping = {0: "Loyalists", 1: "Champions"} if mapping is None else mapping
    _, _, lab = _fixed(spark, base_dir, k)
    return pz.apply_persona_map(lab.select(KEY, "cluster"), mapping)


def persona_profiles(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    means = cluster_means(spark, base_dir, k).checkpoint()
    return pz.persona_profiles(pz.persona_assign(means), means)


def _features_with_persona(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    _, _, lf = _labelled_features(spark, base_dir, k)
    lf = lf.checkpoint()
    mapping = pz.persona_map_of(pz.persona_assign(pz.cluster_means(lf)))
    return pz.apply_persona_map(lf, mapping)


def persona_kpis(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return pz.persona_kpis(_features_with_persona(spark, base_dir, k))


def persona_sales_share(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    return pz.persona_sales_share(_features_with_persona(spark, base_dir, k))


# --------------------------------------------------------------------------- frozen model

def frozen_model(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> tuple[pz.SegmentationModel, DataFrame]:
    """The grain-'all' model (standard scaler, fixed-round centres, persona names)."""
    prep, fit, lf = _labelled_features(spark, base_dir, k)
    lf = lf.checkpoint()
    mapping = pz.persona_map_of(pz.persona_assign(pz.cluster_means(lf)))
    model = pz.SegmentationModel(prep.scaler, fit.centres, mapping, {"k": k, "grain": "all", "rounds": ROUNDS})
    return model, pz.apply_persona_map(lf, mapping)


def yearly_features(spark: SparkSession, base_dir: str, year: int) -> DataFrame:
    m = inputs.metrics(spark, base_dir, "year", (year, year)).where(F.col("period_start") == F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    return feat.customer_features(m)


def persona_predict(spark: SparkSession, base_dir: str, year: int = 2024, k: int = DEFAULT_K) -> DataFrame:
    model, _ = frozen_model(spark, base_dir, k)
    return model.predict(yearly_features(spark, base_dir, year))


def monthly_personas(spark: SparkSession, base_dir: str, model: pz.SegmentationModel) -> DataFrame:
    """(customer_id, period_key, persona) for every customer-month with transactions."""
    monthly = inputs.metrics(spark, base_dir, "month")
    feats = feat.customer_features(monthly, period_col="period_start")
    pts = km.as_points(model.scaler.transform(feats, keep=[KEY, "period_start"]), model.features,
                       keep=["period_start"])
    best = km.nearest(F.col("x"), model.centres)
    lab = pts.select(KEY, "period_start", best["cluster"].cast("int").alias("cluster"))
    named = pz.apply_persona_map(lab, model.personas)
    return named.select(KEY, (F.year("period_start") * 100 + F.month("period_start")).cast("int").alias("period_key"),
                        "persona")


def status_changes(history: DataFrame) -> DataFrame:
    """Persona changes per customer and month, 'Not Active' filling months without a score."""
    from pyspark.sql import Window
    as_month = F.to_date(F.concat_ws("-", (F.col("period_key") / 100).cast("int").cast("string"),
                                     F.lpad((F.col("period_key") % 100).cast("string"), 2, "0"), F.lit("01")))
    h = history.withColumn("_m", as_month)
    last = h.select(F.max("_m")).scalar()
    first = h.groupBy(KEY).agg(F.min("_m").alias("_first"))
    months = first.select(KEY, F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("_m"))
    filled = (months.join(h.select(KEY, "_m", "persona"), [KEY, "_m"], "left")
              .withColumn("persona", F.coalesce("persona", F.lit(pz.NOT_ACTIVE))))
    w = Window.partitionBy(KEY).orderBy("_m")
    prev = filled.withColumn("old_persona", F.lag("persona").over(w))
    return prev.where(F.col("old_persona").isNotNull() & (F.col("old_persona") != F.col("persona"))).select(
        KEY, (F.year("_m") * 100 + F.month("_m")).cast("int").alias("period_key"), "old_persona",
        F.col("persona").alias("new_persona"))


def persona_status_change(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    model, _ = frozen_model(spark, base_dir, k)
    return status_changes(monthly_personas(spark, base_dir, model))


def business_kpi_report(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Monthly retention, volume per active customer and share of Champions."""
    model, _ = frozen_model(spark, base_dir, k)
    return pz.business_kpis(inputs.unified(spark, base_dir), monthly_personas(spark, base_dir, model))


def sales_team_dashboard(spark: SparkSession, base_dir: str, month: int | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Persona, last purchase, sales trend and free goods of every customer, by default as of the latest month."""
    fact = inputs.keyed_fact(spark, base_dir)
    month = month or fact.agg(F.max("period_key")).first()[0] or 0  # 0: no transactions at all
    model, _ = frozen_model(spark, base_dir, k)
    return pz.sales_dashboard(inputs.dim_customers(spark, base_dir), fact, monthly_personas(spark, base_dir, model), month)


def persona_transition_counts(changes: DataFrame) -> DataFrame:
    """Customers per (month, old persona, new persona) from the status changes."""
    return changes.groupBy("period_key", "old_persona", "new_persona").agg(
        F.count(F.lit(1)).alias("customer_count"))


def persona_transitions(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per month, how many customers moved from each persona to each other persona."""
    return persona_transition_counts(persona_status_change(spark, base_dir, k))


def fct_with_persona(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    model, _ = frozen_model(spark, base_dir, k)
    history = monthly_personas(spark, base_dir, model)
    fact = inputs.keyed_fact(spark, base_dir)
    return (fact.join(history, ["customer_id", "period_key"], "left")
            .withColumn("persona", F.coalesce("persona", F.lit(pz.NOT_ACTIVE)))
            .select(*wh.FACT_COLUMNS, "persona"))


def persona_history_refresh(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Score every month with the frozen model, write status changes and the fact with personas.

    Returns one row per written table with its row count.
    """
    out = work_dir(spark, "persona_history")
    model, _ = frozen_model(spark, base_dir, k)
    model.save(spark, f"{out}/model")
    history = monthly_personas(spark, base_dir, model)
    history.write.mode("overwrite").parquet(f"{out}/persona_history")
    history = spark.read.parquet(f"{out}/persona_history")
    status_changes(history).write.mode("overwrite").parquet(f"{out}/persona_status_change")
    fact = inputs.keyed_fact(spark, base_dir)
    (fact.join(history, ["customer_id", "period_key"], "left")
     .withColumn("persona", F.coalesce("persona", F.lit(pz.NOT_ACTIVE)))
     .select(*wh.FACT_COLUMNS, "persona")
     .write.mode("overwrite").partitionBy("period_key").parquet(f"{out}/fct_with_persona"))
    rows = [(t, spark.read.parquet(f"{out}/{t}").count(), f"{out}/{t}")
            for t in ("persona_history", "persona_status_change", "fct_with_persona")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")


def model_roundtrip(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    out = work_dir(spark, "model_roundtrip")
    model, labelled = frozen_model(spark, base_dir, k)
    model.save(spark, f"{out}/model")
    labelled.select(KEY, "cluster", "persona").write.mode("overwrite").parquet(f"{out}/results")
    # A fresh session shares the context but nothing else: the model must come from the tables.
    fresh = spark.newSession()
    loaded = pz.SegmentationModel.load(fresh, f"{out}/model")
    before = fresh.read.parquet(f"{out}/results")
    after = loaded.predict(inputs.features(fresh, base_dir)).select(
        KEY, F.col("cluster").alias("cluster_after"), F.col("persona").alias("persona_after"))
    return before.join(after, KEY, "left")


def customer_segmentation(spark: SparkSession, base_dir: str, k: int | None = None, ks: list[int] | None = None,
                          n_starts: int = 10, seed: int = 42, min_transactions: int = 1,
                          snapshot_date=None) -> DataFrame:
    """End to end: features, activity and snapshot filters, scaling, choice of k, k-means, names.

    Saves the scaler, centres, feature list and persona map, the sweep metrics and the
    per-customer clusters under a new folder, and returns (customer_id, cluster, persona).
    """
    from ..operators.relational import activity_filter, snapshot_filter
    ks = ks or K_RANGE
    if snapshot_date is None:
        feats = inputs.features(spark, base_dir)
    else:
        feats = feat.customer_features(snapshot_filter(inputs.metrics(spark, base_dir, "month"), snapshot_date, "period_start"))
    feats = activity_filter(feats, min_transactions, "total_sold_transactions")
    prep = Prepared(spark, base_dir, feats)
    fits = km.fit_kmeans(prep.points, ks if k is None else [k], n_starts, seed)
    sweep = _sweep_rows(prep, ks, n_starts, seed, fits) if k is None else []
    chosen = k if k is not None else _chosen_k(sweep)
    fit = fits[chosen]
    lab = prep.labelled(fit.centres)
    lf = prep.features.join(lab.select(KEY, "cluster"), KEY).checkpoint()
    mapping = pz.persona_map_of(pz.persona_assign(pz.cluster_means(lf)))
    model = pz.SegmentationModel(prep.scaler, fit.centres, mapping, {"k": chosen, "n_starts": n_starts, "seed": seed})
    out = work_dir(spark, "customer_segmentation")
    model.save(spark, f"{out}/model")
    if sweep:
        spark.createDataFrame([(kk, i, s, c, kk == chosen) for kk, i, s, c in sweep],
                              "k int, inertia double, silhouette double, calinski_harabasz double, chosen boolean") \
            .write.mode("overwrite").parquet(f"{out}/sweep")
    result = pz.apply_persona_map(lf.select(KEY, "cluster"), mapping)
    result.write.mode("overwrite").parquet(f"{out}/customers")
    return spark.read.parquet(f"{out}/customers")


def executive_summary(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Overview, model quality and one finding and recommendation per persona, as text rows."""
    from ..operators.profiling import dataset_overview
    ov = dataset_overview(inputs.keyed_fact(spark, base_dir)).first()
    prep, fit, lab = _fixed(spark, base_dir, k)
    lab = lab.checkpoint()
    n, s = km.silhouette(lab)
    grade = km.quality_grade(s)
    lf = prep.features.join(lab.select(KEY, "cluster"), KEY).checkpoint()
    mapping = pz.persona_map_of(pz.persona_assign(pz.cluster_means(lf)))
    shares = pz.persona_sales_share(pz.apply_persona_map(lf, mapping)).collect()
    rows = [("overview", None, f"{ov['row_count']} transactions, {ov['customer_count']} customers, "
                               f"{ov['material_count']} materials, {ov['first_date']} to {ov['last_date']}"),
            ("model", None, f"k={k}, silhouette={s if s is None else round(s, 3)} ({grade}), "
                            f"inertia={round(km.inertia(lab, prep.dim), 3)}")]
    for r in shares:
        text = pz.PERSONA_TEXT.get(r["persona"], pz.GENERIC_TEXT)
        rows.append(("persona", r["persona"],
                     f"{r['customer_count']} customers ({round(100 * r['customer_share'], 1)}%), "
                     f"{round(100 * (r['sales_share'] or 0), 1)}% of volume, mean FOC ratio "
                     f"{round(r['avg_foc_ratio'] or 0, 3)}. {text[1]}"))
    return spark.createDataFrame(rows, "section string, persona string, text string")
