"""Warehouse models: staging, intermediate and marts layers as DataFrame functions.

Each model is a function from its input DataFrames to its output DataFrame, so Catalyst sees a
whole layer stack as one plan and prunes columns and pushes filters down to the raw scans.

Rules that are ours (the original model SQL is not available) are stated in each docstring.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (EMAIL_PATTERN, blank_to_null, date_key, digits_as_long, is_blank,
                               month_start, period_key, ratio, trim_ws)
from ..session import checkpoint_root
from ..sources.tables import SOURCE_ROW

SALES = "sales"
FOC = "foc"
VALID_YEARS = (2020, 2024)


# --------------------------------------------------------------------------- staging

def stg_customers(raw_customer: DataFrame) -> DataFrame:
    """One row per raw customer row: trimmed names, validated lower-case email, upper-case country.

    ``full_name`` joins the trimmed non-blank name parts with one space (null when both are
    missing). ``email_clean`` is the trimmed, lower-cased email when the trimmed value matches
    the email pattern, else null. ``country_std`` is the trimmed upper-case country, null when
    blank. The flags mark a null or blank email and company.
    """
    first = trim_ws("first_name")
    last = trim_ws("last_name")
    full = F.concat_ws(" ", blank_to_null("first_name"), blank_to_null("last_name"))
    email = trim_ws("email")
    return raw_customer.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.when(full != "", full).alias("full_name"),
        F.when(email.rlike(EMAIL_PATTERN), F.lower(email)).alias("email_clean"),
        F.upper(blank_to_null("country")).alias("country_std"),
        is_blank("email").alias("email_missing_flag"),
        is_blank("company").alias("company_missing_flag"),
    )


def _row_id(df: DataFrame, prefix: str) -> F.Column:
    """Stable unique id of a source line.

    Uses the ``source_row`` provenance (file name and row index) when the frame has it, which
    costs no shuffle. Frames without provenance get a content hash; equal rows then need a
    per-copy number, see :func:`number_copies`.
    """
    if SOURCE_ROW in df.columns:
        return F.concat(F.lit(prefix + ":"), F.col(SOURCE_ROW))
    return F.concat(F.lit(prefix + ":"), F.col("_content_key"))


def number_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``_content_key``: an md5 of every column plus the copy number among equal rows.

    Copies are first spread over salt buckets so that a group of many equal rows is numbered
    by several tasks; bucket offsets come from a small per-(key, bucket) count table. The salted
    rows are checkpointed, as rows that are equal could get other salts when read again.
    """
    checkpoint_root(df.sparkSession)
    marker = F.lit("\u0000")
    content = F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), marker) for c in columns]))
    salted = (df.withColumn("_h", content)
              .withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(64)))
              .checkpoint())
    counts = salted.groupBy("_h", "_salt").count()
    w = Window.partitionBy("_h").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("count").over(w), F.lit(0))).drop("count")
    within = Window.partitionBy("_h", "_salt").orderBy(F.lit(1))
    numbered = salted.withColumn("_rn", F.row_number().over(within) - 1).join(offsets, ["_h", "_salt"])
    return (numbered.withColumn("_content_key",
                                F.concat_ws("-", "_h", (F.col("_off") + F.col("_rn")).cast("string")))
            .drop("_h", "_salt", "_rn", "_off"))


def _staged_transactions(raw: DataFrame, qty_col: str, id_name: str, prefix: str,
                         positive_only: bool) -> DataFrame:
    if SOURCE_ROW not in raw.columns:
        raw = number_copies(raw, ["customer_id", "year", "month", "material_code", qty_col])
    code = F.upper(trim_ws("material_code"))
    valid = (F.col("customer_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
             & F.col("material_code").isNotNull() & F.col(qty_col).isNotNull()
             & F.col("month").between(1, 12) & F.col("year").between(*VALID_YEARS))
    if positive_only:
        valid = valid & (F.col(qty_col) > 0)
    return raw.select(
        _row_id(raw, prefix).alias(id_name),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        period_key("year", "month").cast("int").alias("period_key"),
        month_start("year", "month").alias("transaction_date"),
        code.alias("material_code"),
        digits_as_long("material_code").alias("material_id"),
        F.col(qty_col).cast("bigint").alias(qty_col),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )


def stg_sales(raw_sales: DataFrame) -> DataFrame:
    """One row per raw sales line, typed, with period key, month date, material id and validity.

    ``period_key = year*100 + month`` for a month in 1..12; ``material_code`` is trimmed and
    upper-cased and ``material_id`` is its digits. A row is valid when every column is present,
    the month is 1..12 and the year 2020..2024. Invalid rows are flagged, never dropped.
    """
    return _staged_transactions(raw_sales, "quantity", "transaction_id", "S", positive_only=False)


def stg_foc(raw_foc: DataFrame) -> DataFrame:
    """As :func:`stg_sales` for free-of-charge lines; validity also needs a positive quantity."""
    return _staged_transactions(raw_foc, "quantity_foc", "foc_id", "F", positive_only=True)


# --------------------------------------------------------------------------- intermediate

UNIFIED_COLUMNS = ["transaction_id", "transaction_type", "customer_id", "period_key", "transaction_date",
                   "material_code", "material_id", "quantity", "is_valid"]


def transactions_unified(sales: DataFrame, foc: DataFrame) -> DataFrame:
    """Bag union of staged sales and free-of-charge rows, tagged ``sales`` or ``foc``."""
    s = sales.select(F.col("transaction_id"), F.lit(SALES).alias("transaction_type"), "customer_id",
                     "period_key", "transaction_date", "material_code", "material_id", "quantity", "is_valid")
    f = foc.select(F.col("foc_id").alias("transaction_id"), F.lit(FOC).alias("transaction_type"),
                   "customer_id", "period_key", "transaction_date", "material_code", "material_id",
                   F.col("quantity_foc").alias("quantity"), "is_valid")
    return s.unionByName(f)


def _type_metrics() -> list:
    is_s = F.col("transaction_type") == SALES
    is_f = F.col("transaction_type") == FOC
    return [
        F.coalesce(F.sum(F.when(is_s, F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_sold_quantity"),
        F.count_if(is_s).cast("bigint").alias("total_sold_transactions"),
        F.coalesce(F.sum(F.when(is_f, F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_foc_quantity"),
        F.count_if(is_f).cast("bigint").alias("total_foc_transactions"),
        F.median(F.when(is_s, F.col("quantity"))).alias("median_sold_order_size"),
        F.median(F.when(is_f, F.col("quantity"))).alias("median_foc_order_size"),
    ]


def foc_ratio_of(sold: str = "total_sold_quantity", foc: str = "total_foc_quantity") -> F.Column:
    """foc / (sold + foc), null when the sum is 0."""
    return ratio(F.col(foc), F.col(sold) + F.col(foc))


def customer_analytics(raw_customer: DataFrame, unified: DataFrame) -> DataFrame:
    """Per customer of ``raw_customer``: sold and free totals, ratio, counts and median sizes.

    Only valid transactions of known customers count. Customers without any keep a row with
    zero totals and null ratio and medians. The aggregation runs before the join. Equal quantities of
    a customer are counted first, on the map side, so the medians take one row per different
    quantity and a customer holding a large share of rows is combined before the shuffle.
    """
    sizes = unified.where("is_valid").groupBy("customer_id", "transaction_type", "quantity").agg(F.count(F.lit(1)).alias("n"))
    measures = []
    for kind, name in ((SALES, "sold"), (FOC, "foc")):
        this = F.col("transaction_type") == kind
        measures += [F.sum(F.when(this, F.col("quantity") * F.col("n"))).alias(f"total_{name}_quantity"),
                     F.sum(F.when(this, F.col("n"))).alias(f"total_{name}_transactions"),
                     F.percentile(F.when(this, F.col("quantity")), F.lit(0.5), F.col("n")).alias(f"median_{name}_order_size")]
    per_customer = sizes.groupBy("customer_id").agg(*measures)
    customers = raw_customer.select(F.col("customer_id").cast("bigint")).distinct()
    joined = customers.join(per_customer, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "customer_id",
        F.coalesce("total_sold_quantity", zero).alias("total_sold_quantity"),
        F.coalesce("total_foc_quantity", zero).alias("total_foc_quantity"),
        F.coalesce("total_sold_transactions", zero).alias("total_sold_transactions"),
        F.coalesce("total_foc_transactions", zero).alias("total_foc_transactions"),
        "median_sold_order_size", "median_foc_order_size")
    return out.select(
        "customer_id", "total_sold_quantity", "total_foc_quantity",
        foc_ratio_of().alias("foc_ratio"),
        "total_sold_transactions", "total_foc_transactions",
        "median_sold_order_size", "median_foc_order_size",
        (foc_ratio_of() > 0.1).alias("high_foc_flag"))


# --------------------------------------------------------------------------- marts

def customer_key(customer_id: str = "customer_id") -> F.Column:
    """Surrogate key of a customer: md5 of the natural key, the same on every run."""
    return F.md5(F.col(customer_id).cast("string"))


def dim_customers(stg_cust: DataFrame, analytics: DataFrame) -> DataFrame:
    """Customer dimension: surrogate key, cleaned attributes, sales score and value segment.

    ``score`` is the customer's sold total over the largest sold total (null when that is not
    positive); ``segment`` is 'Not Active' without sales, else High (score >= 2/3), Medium
    (>= 1/3) or Low. Attributes come from the smallest cleaned row of the customer id.
    """
    attrs = (stg_cust.groupBy("customer_id")
             .agg(F.min(F.struct("full_name", "email_clean", "country_std")).alias("_a"))
             .select("customer_id", "_a.full_name", "_a.email_clean", "_a.country_std"))
    top = analytics.select(F.max("total_sold_quantity")).scalar()
    score = F.when(top > 0, ratio(F.col("total_sold_quantity"), top))
    base = analytics.select("customer_id", "total_sold_quantity", "total_sold_transactions",
                            score.alias("score"))
    segment = (F.when(F.col("total_sold_transactions") == 0, "Not Active")
               .when(F.col("score") >= 2.0 / 3.0, "High")
               .when(F.col("score") >= 1.0 / 3.0, "Medium")
               .otherwise("Low"))
    return base.join(attrs, "customer_id", "left").select(
        customer_key().alias("customer_key"), "customer_id", "full_name", "email_clean", "country_std",
        "total_sold_quantity", "total_sold_transactions", "score", segment.alias("segment"))


def material_code_totals(unified: DataFrame) -> DataFrame:
    """Totals of valid transactions per material, customer and material code.

    Numeric aggregates only, so it stays a hash aggregate that combines a large customer's lines on
    the map side; taking the minimum of a string over the raw lines would sort all of them instead.
    The material dimension and the all-time metrics without medians are sums of these few rows.
    """
    is_s = F.col("transaction_type") == SALES
    is_f = F.col("transaction_type") == FOC
    return (unified.where(F.col("is_valid") & F.col("material_id").isNotNull())
            .groupBy("material_id", "customer_id", "material_code")
            .agg(F.min("period_key").alias("first_period"),
                 F.max("period_key").alias("last_period"),
                 F.max("transaction_date").alias("last_activity"),
                 F.sum(F.when(is_s, F.col("quantity"))).alias("sold"),
                 F.sum(F.when(is_f, F.col("quantity"))).alias("foc"),
                 F.count_if(is_s).alias("sold_transactions"),
                 F.count_if(is_f).alias("foc_transactions")))


def dim_material(unified: DataFrame) -> DataFrame:
    """One row per material id of valid transactions: code, period range, totals and reach."""
    return dim_material_of(material_code_totals(unified))


def dim_material_of(per_code: DataFrame) -> DataFrame:
    """The material dimension from :func:`material_code_totals`."""
    per_customer = (per_code.groupBy("material_id", "customer_id")
                    .agg(F.min("material_code").alias("material_code"),
                         F.min("first_period").alias("first_period"),
                         F.max("last_period").alias("last_period"),
                         F.sum("sold").alias("sold"),
                         F.sum("foc").alias("foc")))
    return (per_customer.groupBy("material_id")
            .agg(F.min("material_code").alias("material_code"),
                 F.min("first_period").alias("first_period"),
                 F.max("last_period").alias("last_period"),
                 F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("total_sold_quantity"),
                 F.coalesce(F.sum("foc"), F.lit(0)).cast("bigint").alias("total_foc_quantity"),
                 F.count("customer_id").alias("customer_count")))


FACT_COLUMNS = ["transaction_key", "customer_key", "customer_id", "date_key", "period_key", "material_id",
                "transaction_type", "quantity"]


def fct_transactions(unified: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Transaction fact: one row per valid transaction with customer key and date key.

    The customer key comes from a left join with the dimension (one row per customer, so no
    fact row is repeated); transactions of unknown customers keep a null key.
    """
    keys = dim_cust.select("customer_id", "customer_key")
    valid = unified.where("is_valid")
    return valid.join(keys, "customer_id", "left").select(
        F.col("transaction_id").alias("transaction_key"), "customer_key", "customer_id",
        date_key("transaction_date").cast("int").alias("date_key"), "period_key", "material_id",
        "transaction_type", "quantity")


GRAINS = ("all", "year", "month")


def customer_material_metrics(unified: DataFrame, grain: str = "all", last_activity: bool = False) -> DataFrame:
    """Long-form customer summary: seven metrics per customer, period and material.

    ``grain`` is 'all' (period_start null), 'year' or 'month' (first day of the period).
    Inputs are valid transactions with a material id, of any customer. With ``last_activity`` a
    column of that name holds the latest transaction date.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "all":
        period = F.lit(None).cast("date")
    else:
        period = F.trunc("transaction_date", grain)
    rows = unified.where(F.col("is_valid") & F.col("material_id").isNotNull()).withColumn("period_start", period)
    agg = rows.groupBy("customer_id", "period_start", "material_id").agg(
        *_type_metrics(), F.max("transaction_date").alias("last_activity"))
    return agg.select("customer_id", "period_start", "material_id", "total_sold_quantity",
                      "total_sold_transactions", "total_foc_quantity", "total_foc_transactions",
                      foc_ratio_of().alias("foc_ratio"), "median_sold_order_size", "median_foc_order_size",
                      *(["last_activity"] if last_activity else []))


def all_time_metrics_of(per_code: DataFrame) -> DataFrame:
    """:func:`customer_material_metrics` over all time with the last activity, without medians, from :func:`material_code_totals`."""
    zero = F.lit(0)
    totals = per_code.groupBy("customer_id", "material_id").agg(
        F.coalesce(F.sum("sold"), zero).cast("bigint").alias("total_sold_quantity"),
        F.sum("sold_transactions").alias("total_sold_transactions"),
        F.coalesce(F.sum("foc"), zero).cast("bigint").alias("total_foc_quantity"),
        F.sum("foc_transactions").alias("total_foc_transactions"),
        F.max("last_activity").alias("last_activity"))
    return totals.select("customer_id", F.lit(None).cast("date").alias("period_start"), "material_id", "total_sold_quantity",
                         "total_sold_transactions", "total_foc_quantity", "total_foc_transactions",
                         foc_ratio_of().alias("foc_ratio"), "last_activity")


def customer_summary(metrics: DataFrame, material_ids: list[int] | None = None) -> DataFrame:
    """Wide customer summary: ``mat_<id>_total_sold_quantity``, ``_total_sold_transactions`` and
    ``_foc_ratio`` per material, plus the overall transaction count.

    The material list is passed explicitly (sorted) so that the width is fixed and stored with
    any model fitted on it; when omitted it is read from the metrics (one small distinct).
    Empty cells are 0. ``surrogate_id`` is the md5 of customer and period; ``transaction_date``
    is the period start, or the customer's last activity when there is one period and the metrics
    hold ``last_activity``. The metrics have one row per (customer, period, material), so the
    pivot is one grouped aggregate of conditional picks, with the total in the same pass.
    """
    if material_ids is None:
        material_ids = sorted(r[0] for r in metrics.select("material_id").distinct().collect())
    keys = ["customer_id", "period_start"]
    aggs = []
    for m in material_ids:
        this = F.col("material_id") == F.lit(m)
        aggs += [F.coalesce(F.max(F.when(this, F.col("total_sold_quantity"))), F.lit(0)).cast("bigint")
                 .alias(f"mat_{m}_total_sold_quantity"),
                 F.coalesce(F.max(F.when(this, F.col("total_sold_transactions"))), F.lit(0)).cast("bigint")
                 .alias(f"mat_{m}_total_sold_transactions"),
                 F.coalesce(F.max(F.when(this, F.col("foc_ratio"))), F.lit(0.0)).alias(f"mat_{m}_foc_ratio")]
    total = (F.sum("total_sold_transactions") + F.sum("total_foc_transactions")).alias("total_transactions")
    last = F.max("last_activity") if "last_activity" in metrics.columns else F.lit(None).cast("date")
    wide = metrics.groupBy(*keys).agg(*aggs, total, last.alias("last_activity"))
    surrogate = F.md5(F.concat_ws("|", F.col("customer_id").cast("string"),
                                  F.coalesce(F.col("period_start").cast("string"), F.lit("all"))))
    return wide.select(surrogate.alias("surrogate_id"), "customer_id", F.coalesce("period_start", "last_activity").alias("transaction_date"),
                       *[f"mat_{m}_{c}" for m in material_ids
                         for c in ("total_sold_quantity", "total_sold_transactions", "foc_ratio")],
                       "total_transactions")


SUMMARY_CELLS = {"total_sold_quantity": "bigint", "total_sold_transactions": "bigint", "foc_ratio": "double"}


def summary_to_metrics(wide: DataFrame) -> DataFrame:
    """A wide customer summary as one row per customer and material, the reverse of :func:`customer_summary`.

    Materials are taken from the column names ``mat_<id>_<metric>``; other columns are ignored. A missing
    column or null counts as 0, and materials of which a customer has only zeros give no row. So
    the free-goods ratio is 0 where the metrics have null.
    """
    materials: dict[int, dict[str, str]] = {}
    for column in wide.columns:
        found = re.fullmatch(rf"mat_([0-9]+)_({'|'.join(SUMMARY_CELLS)})", column)
        if found:
            cells = materials.setdefault(int(found[1]), {})
            if found[2] in cells:
                raise ValueError(f"{cells[found[2]]} and {column} are the same cell")
            cells[found[2]] = column

    def cell(columns: dict[str, str], metric: str) -> F.Column:
        zero = F.lit(0).cast(SUMMARY_CELLS[metric])
        return (F.coalesce(F.col(columns[metric]).cast(SUMMARY_CELLS[metric]), zero) if metric in columns else zero).alias(metric)

    rows = [F.struct(F.lit(m).cast("bigint").alias("material_id"), *[cell(columns, c) for c in SUMMARY_CELLS])
            for m, columns in sorted(materials.items())]
    if not rows:
        return wide.sparkSession.createDataFrame([], "customer_id bigint, material_id bigint, " + ", ".join(f"{c} {t}" for c, t in SUMMARY_CELLS.items()))
    return (wide.select(F.col("customer_id").cast("bigint").alias("customer_id"), F.inline(F.array(*rows)))
            .where(" OR ".join(f"{c} != 0" for c in SUMMARY_CELLS)))
