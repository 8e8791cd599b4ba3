"""Stand-ins for personal data that only the holder of a secret could link to a person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as hex digits, built from Spark's own hash; NULL stays NULL."""
    key = secret.ljust(BLOCK_BYTES, b"\0")
    if len(key) > BLOCK_BYTES:
        raise ValueError(f"the secret is longer than {BLOCK_BYTES} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymise(subscribers: DataFrame, secret: bytes) -> DataFrame:
    """``subscribers`` with stand-ins for name, address and phone, and only the year of birth.

    Equal originals of a column get equal stand-ins. The column's name is part of what is hashed, so an address can't
    be recognised by a name that equals it.
    """
    hidden = {c: keyed_hash(F.concat(F.lit(f"{c}:"), F.col(c)), secret) for c in ("name", "address", "phone")}
    return subscribers.withColumns(hidden | {"date_of_birth": F.trunc("date_of_birth", "year")})
