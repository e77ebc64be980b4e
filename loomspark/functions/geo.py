"""Geohash cells as a built-in expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """Standard base-32 geohash of (latitude, longitude) with ``precision`` characters.

    Each axis is quantised to its share of the ``5 * precision`` bits (longitude
    takes the extra bit when the count is odd), the bits are interleaved
    starting with longitude, and every five bits become one character.  Null
    when either coordinate is null.
    """
    bits = 5 * precision
    lon_bits = (bits + 1) // 2
    lat_bits = bits // 2
    lon_cell = F.least(F.floor((lon + 180.0) / 360.0 * float(1 << lon_bits)), F.lit((1 << lon_bits) - 1)).cast("bigint")
    lat_cell = F.least(F.floor((lat + 90.0) / 180.0 * float(1 << lat_bits)), F.lit((1 << lat_bits) - 1)).cast("bigint")

    def bit(position: int) -> Column:
        # Interleaved bit ``position`` (0 = most significant): even from longitude, odd from latitude.
        if position % 2 == 0:
            return F.shiftright(lon_cell, lon_bits - 1 - position // 2).bitwiseAND(1)
        return F.shiftright(lat_cell, lat_bits - 1 - (position - 1) // 2).bitwiseAND(1)

    chars = []
    for i in range(precision):
        code = F.lit(0).cast("bigint")
        for p in range(5 * i, 5 * i + 5):
            code = code * 2 + bit(p)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), 1))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))
