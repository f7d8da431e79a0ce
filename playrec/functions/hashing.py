"""Seeded hashing used for repeatable splits and sampling.

``h(a, b, ...)`` joins its arguments as text with ':' and reads the first 8 hex digits of
the MD5 digest as an unsigned integer. It is stateless, so a retried task draws the same
values, and any SQL engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*parts: Column | str | int) -> Column:
    """The 32-bit unsigned hash of the ':'-joined text of ``parts`` as a bigint."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
