"""Fixed-size random sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand


def sample_rows(
    df: DataFrame, sample_size: int, seed: int = 0
) -> tuple[DataFrame, int]:
    """Sample up to ``sample_size`` rows without replacement. Return the sample and the input row count.

    A plain limit would be biased towards the first files, and thus the earliest dates. Instead, select the
    rows with the lowest random keys. A prefilter keeps only slightly more than ``sample_size`` rows; its margin
    of ten standard deviations puts the probability of an undersized sample below 1 in 10^20.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df, row_count
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / row_count
    candidates_df = df.withColumn("_draw", rand(seed)).filter(col("_draw") < fraction)
    return candidates_df.orderBy("_draw").limit(sample_size).drop("_draw"), row_count
