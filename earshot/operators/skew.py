"""Joins that stay balanced when one key holds a large share of the rows.

A listener can send a third of all plays. Joining raw plays by listener id
with a shuffle would put all of that listener's plays in one task. A salted
join spreads them: each big-side row gets a deterministic salt from its own
content, and each small-side key is repeated once per salt value, so the hot
key's rows are split over ``salts`` tasks. If Spark chooses to broadcast the
small side, the salt costs almost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_SALTS = 32


def salted_semi_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    salt_columns: list[str],
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``small``, with the hot keys split.

    ``salt_columns`` are columns of ``big`` that vary within a key; their hash
    picks the salt, so a retried task assigns every row the same salt.
    """
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(*salt_columns), F.lit(salts)))
    salted_small = small.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias(SALT)
    )
    return salted_big.join(salted_small, [key, SALT], "left_semi").drop(SALT)
