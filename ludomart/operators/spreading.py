"""Repartitioning that scales the partition count with the input size."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame

from ludomart.sources.locations import Location

FILE_BYTES_PER_TASK = 8 * 2**20


def repartition_by_input_size(df: DataFrame, *key: Column | str) -> DataFrame:
    """Hash rows by a fine key into one task per `FILE_BYTES_PER_TASK` of the files behind them.

    Use it before an aggregation with nearly as many groups as rows. Spark would first aggregate in
    the tasks that make the rows, which saves little and takes a hash table as large as they are.
    """
    spark = df.sparkSession
    input_bytes = sum(
        Location(spark, unquote(file)).file_size() for file in df.inputFiles()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(input_bytes / FILE_BYTES_PER_TASK),
    )
    return df.repartition(num_partitions, *key)
