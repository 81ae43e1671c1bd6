"""Pseudo-random draws that depend on a key alone, so partitioning and retries cannot change them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_uniform(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """A draw in [0, 1) from the MD5 of ``<seed>:<key>``, which any other tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
