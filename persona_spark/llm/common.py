"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as soon as it has ended, instead of when its frames are collected.

    For steps that write what they find before the next one starts.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def python_ready(df: DataFrame) -> DataFrame:
    """The same frame, once the package can be imported by the executors' Python workers."""
    ship_package(df.sparkSession)
    return df


def held_out(doc_id: Column) -> Column:
    """Rows kept away from training: crc32 of the id as text leaves 2 when divided by 4."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def partitions_for(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which users scale with their data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_ranges(ids: DataFrame, column: str) -> tuple[int, Callable[[DataFrame], DataFrame]]:
    """Ranges of an id with about equally many rows, one per shuffle partition.

    Returns their number and a function that adds the number of a row's range as ``part``. Only
    the bounds reach the driver.
    """
    n = partitions_for(ids)
    bounds = ids.stat.approxQuantile(column, [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    if not bounds:
        return 1, lambda df: df.withColumn("part", F.lit(0))
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_id", outputCol="part")

    def with_part(df: DataFrame) -> DataFrame:
        found = cut.transform(df.withColumn("_id", F.col(column).cast("double")))
        return found.withColumn("part", F.col("part").cast("int")).drop("_id")

    return len(splits) - 1, with_part


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
