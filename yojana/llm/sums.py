"""Sums of long number arrays per key over all partitions, in two steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for key, salt, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            row = values.values.to_numpy(zero_copy_only=False)
            sums[key, salt] = sums[key, salt] + row if (key, salt) in sums else row
    for (key, salt), total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([x], schema.field(i).type) for i, x in enumerate((key, salt, total))],
                                         schema=schema)


def sum_arrays(df: DataFrame, key: str, values: str) -> DataFrame:
    """(key, values): the element-wise sum of the arrays of each key; arrays of a key have one length.

    Rows are expected to be sums over partitions already, a few for each. They are added up in
    ``SALTS`` groups of partitions first, which bounds the rows that reach the last task of a key.
    """
    part = df.select(key, (F.spark_partition_id() % SALTS).alias("salt"), F.col(values).cast("array<double>").alias(values))
    once = part.repartition(F.col(key), F.col("salt")).mapInArrow(_add_up, part.schema)
    last = once.select(key, F.lit(0).alias("salt"), values)
    return last.repartition(F.col(key)).mapInArrow(_add_up, last.schema).drop("salt")
