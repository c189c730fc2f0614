"""Deterministic pseudorandom numbers derived from a seed and a row's key.

Unlike ``rand()``, they are stable across file layouts and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Hash the keys to a uniform double in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(1 << 53)
