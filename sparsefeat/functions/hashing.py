"""MD5 feature hashing and seeded hash-based uniform values as column expressions.

A token is the value followed by the feature id in decimal, with no separator,
so ``(2, '11')`` and ``(12, '1')`` both give ``'112'``.  Its bucket is the
128-bit MD5 digest of the token's UTF-8 bytes, read as an unsigned big-endian
integer, modulo the bucket count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 2**32


def token(feature_id: Column, value: Column) -> Column:
    return F.concat(value, feature_id.cast("string"))


def _hex_word(digest: Column, offset: int) -> Column:
    """Eight hex digits of ``digest`` starting at 1-based ``offset``, as bigint."""
    return F.conv(F.substring(digest, offset, 8), 16, 10).cast("bigint")


def digest_bucket(digest: Column, num_buckets: int) -> Column:
    """The hex MD5 ``digest`` as a 128-bit integer modulo ``num_buckets``.

    The digest is folded in four 32-bit words, ``r = (r * 2^32 + word) mod N``,
    which stays inside a bigint for any ``N < 2^31``.  When ``N`` divides
    ``2^32`` only the last word matters.
    """
    if not 1 <= int(num_buckets) < 2**31:
        raise ValueError(f"num_buckets must be in [1, 2^31), got {num_buckets}")
    n = F.lit(int(num_buckets)).cast("bigint")
    if TWO_32 % int(num_buckets) == 0:
        return F.pmod(_hex_word(digest, 25), n).cast("int")
    r = F.lit(0).cast("bigint")
    for offset in (1, 9, 17, 25):
        r = F.pmod(r * F.lit(TWO_32) + _hex_word(digest, offset), n)
    return r.cast("int")


def bucket(text: Column, num_buckets: int) -> Column:
    return digest_bucket(F.md5(text), num_buckets)


def unit_hash(text: Column) -> Column:
    """A value in [0, 1): the first 32 bits of MD5(text) divided by 2^32."""
    return _hex_word(F.md5(text), 1).cast("double") / F.lit(float(TWO_32))
