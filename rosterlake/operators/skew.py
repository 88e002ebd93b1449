"""Skew detection: finding hot keys that have too many rows for one task.

Sampling only determines how the work is partitioned. Every row is processed regardless, so an inaccurate
estimate affects performance but never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.session import get_shuffle_parallelism

# A key is hot if its row count exceeds both this setting and the average number of rows per task.
MIN_HOT_ROWS_SETTING = "spark.rosterlake.minHotRows"
DEFAULT_MIN_HOT_ROWS = 16_000

MIN_HOT_KEY_SAMPLES = 64
SAMPLE_SEED = 7
SALTS_PER_FAIR_SHARE = 4


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys. ``salts`` maps each key's hash to the number of salts to spread it over.

    The number of hot keys cannot exceed the number of tasks, so the mapping stays small at any scale.
    """

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys by sampling the key columns in a single pass."""
        num_tasks = get_shuffle_parallelism(df.sparkSession)
        min_hot_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
        )
        fraction = min(1.0, MIN_HOT_KEY_SAMPLES / min_hot_rows)
        top_keys = (
            df.sample(fraction, SAMPLE_SEED)
            .select(F.xxhash64(*keys).alias("key_hash"))
            .rollup("key_hash")
            .count()
            .orderBy(F.desc("count"))
            .limit(num_tasks + 1)
        )
        estimated_sizes = {
            key_hash: count / fraction for key_hash, count in top_keys.collect()
        }
        threshold = max(min_hot_rows, estimated_sizes.pop(None, 0) / num_tasks)
        skew_ratios = {
            key_hash: size / threshold
            for key_hash, size in estimated_sizes.items()
            if size > threshold
        }
        return cls(
            keys,
            {
                key_hash: math.ceil(ratio * SALTS_PER_FAIR_SHARE)
                for key_hash, ratio in skew_ratios.items()
            },
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.keys).isin(*self.salts)
