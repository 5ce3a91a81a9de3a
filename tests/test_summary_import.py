"""A wide customer summary read back as rows equals the metrics it was made of."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from persona_spark.jobs import inputs, warehouse_jobs
from persona_spark.plans import warehouse as wh
from persona_spark.session import latest_version, work_dir

from .compare import spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_the_import_reverses_the_wide_summary(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    metrics = inputs.metrics(spark, base).checkpoint()
    wide = wh.customer_summary(metrics)
    target = work_dir(spark, "import_test")
    rows = warehouse_jobs.summary_import(wide.select(*reversed(wide.columns)), target)
    expected = metrics.select("customer_id", "material_id", "total_sold_quantity", "total_sold_transactions",
                              F.coalesce("foc_ratio", F.lit(0.0)).alias("foc_ratio"))
    assert spark_rows(rows) == spark_rows(expected) != []
    features = spark.read.parquet(latest_version(spark, target))
    assert spark_rows(features) == spark_rows(inputs.features(spark, base))


def test_columns_are_paired_by_material(spark):
    wide = spark.createDataFrame([(1, 0.5, 3, None, 9, 0, "x"), (2, None, 0, 0, 9, 0, "y")],
                                 "customer_id int, mat_20_foc_ratio double, mat_3_total_sold_quantity int, mat_3_total_sold_transactions int, "
                                 "mat_3_rank int, mat_4_total_sold_quantity int, note string")
    assert spark_rows(wh.summary_to_metrics(wide)) == [(1, 20, 0, 0, 0.5), (1, 3, 3, 0, 0.0)]
    assert wh.summary_to_metrics(wide.select("customer_id", "note")).isEmpty()
    with pytest.raises(ValueError, match="same cell"):
        wh.summary_to_metrics(wide.withColumn("mat_03_total_sold_quantity", F.lit(1)))
