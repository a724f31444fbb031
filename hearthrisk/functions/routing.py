"""Weighted routing of traffic between model variants."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WEIGHT = 1.0
_HASH_BITS = 52


def assign_variant(routing_key: Column, weights: Mapping[str, float | None]) -> Column:
    """Assign ``routing_key`` to a variant using weighted rendezvous hashing. An unset weight defaults to 1.

    Each variant gets an exponentially distributed score from the key's hash, and the lowest score is selected.
    Assignment is stateless, and changing one weight only moves keys to or from that variant.
    """
    rates = {
        name: DEFAULT_WEIGHT if weight is None else weight
        for name, weight in weights.items()
    }
    if not any(rates.values()) or min(rates.values()) < 0:
        raise ValueError(
            f"Traffic weights must not be negative or all zero: {dict(weights)}"
        )

    def hash_score(name: str) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(name), routing_key), 64 - _HASH_BITS
        )
        return -F.log((hash_bits + 0.5) / float(2**_HASH_BITS)) / rates[name]

    candidates = [
        F.struct(hash_score(name).alias("wait"), F.lit(name).alias("variant"))
        for name in rates
        if rates[name]
    ]
    return F.array_min(F.array(*candidates))["variant"]
