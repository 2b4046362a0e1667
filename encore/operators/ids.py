"""Dense numeric ids for text keys, assigned across the cluster.

Comparing and sorting 8-byte numbers is much cheaper than comparing long
strings, so iterative and pairwise jobs work on ids and map back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_ids(df: DataFrame, key: str, id_column: str = "id") -> DataFrame:
    """(key, id): ids 0.. follow the key's sort order, so comparing ids compares keys.

    The sort is a distributed range sort; `zipWithIndex` then numbers the rows
    from per-partition counts, with no list of keys on the driver.
    """
    distinct = df.select(key).distinct().orderBy(key)
    schema = T.StructType([*distinct.schema.fields, T.StructField(id_column, T.LongType(), False)])
    numbered = distinct.rdd.zipWithIndex().map(lambda p: (*p[0], p[1]))
    return df.sparkSession.createDataFrame(numbered, schema)


def order_preserving_ids(df: DataFrame, key: str, id_column: str = "id") -> DataFrame:
    """(key, id): unique ids, not dense, increasing with the key's sort order.

    A distributed range sort followed by `monotonically_increasing_id`, whose
    values grow with the partition index and the row within it. Store the
    result before reuse: the ids are only stable for one computation.
    """
    return df.select(key).distinct().orderBy(key).withColumn(id_column, F.monotonically_increasing_id())
