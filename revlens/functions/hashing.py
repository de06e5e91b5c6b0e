"""Reproducible train/test assignment by a keyed hash.

A row's side depends only on its key: the first 8 hex digits of
``md5(seed + ':' + key)``, read as an unsigned 32-bit integer and divided by
2^32, give a number in [0, 1); the row trains when it is below the train share.
Unlike ``randomSplit``, this does not depend on partitioning or row order, and
repeated rows always land on the same side. Any SQL engine with ``md5`` can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.config import SPLIT_SEED, TRAIN_SHARE


def split_fraction(keys: list[Column | str], seed: int = SPLIT_SEED) -> Column:
    parts = [F.lit(str(seed))]
    for k in keys:
        parts += [F.lit(":"), F.col(k) if isinstance(k, str) else k]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_side(keys: list[Column | str], seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'test' for each row, from its key columns."""
    return F.when(split_fraction(keys, seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df, keys: list[str] | None = None, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED):
    """Split ``df`` into ``(train, test)``.

    With ``keys`` the split is the keyed hash above: reproducible whatever the
    partitioning, and rows with equal keys stay together. Without keys it falls
    back to ``randomSplit``, which depends on the data layout.
    """
    if not keys:
        train, test = df.randomSplit([train_share, 1 - train_share], seed)
        return train, test
    side = split_side(keys, seed, train_share)
    return df.filter(side == "train"), df.filter(side == "test")
