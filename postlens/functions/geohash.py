"""Geohash cells as Spark column expressions.

A cell of ``b`` bits halves longitude ([-180, 180]) and latitude ([-90, 90]) alternately, longitude
first: bit 1 keeps the upper half when the value is strictly above the midpoint, so a point on an edge
belongs to the lower cell and values beyond the range fall into the outermost cell. Longitude gets
``ceil(b / 2)`` bits and latitude ``floor(b / 2)``. A string key spells ``5 * chars`` bits, five per
character, in the base-32 alphabet below.

Instead of bisecting bit by bit, the axis index is computed in closed form and corrected against the
cell's exact edges (every edge is an exact binary fraction of the range, so the comparison is exact).
The two axis indexes are then interleaved bit by bit in one flat expression per axis.
Join keys derived from this chain are declared non-null where they cannot be null, so that Catalyst does
not infer a null filter and push it down through (and inline) the whole chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geohash base-32 alphabet: digits and lower-case letters without a, i, l and o.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
VALID_KEY = r"^[0123456789bcdefghjkmnpqrstuvwxyz]{1,12}\z"

LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)
MAX_BITS = 60

# (direction, dlat, dlon) for the eight neighbours, clockwise from north.
DIRECTIONS = [
    ("N", 1, 0),
    ("NE", 1, 1),
    ("E", 0, 1),
    ("SE", -1, 1),
    ("S", -1, 0),
    ("SW", -1, -1),
    ("W", 0, -1),
    ("NW", 1, -1),
]



def axis_bits(bits: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a ``bits``-bit cell."""
    return (bits + 1) // 2, bits // 2


def _tmp(name: str) -> str:
    return f"__gh_{name}"


def with_axis_index(df: DataFrame, value: Column | str, lo: float, hi: float, bits: int, out: str) -> DataFrame:
    """Add ``out``: the index of the ``bits``-bit interval of [lo, hi] holding ``value`` (lower cell on edges)."""
    v = F.col(value) if isinstance(value, str) else value
    n = 1 << bits
    width = (hi - lo) / n
    guess = _tmp(out + "_g")
    scaled = F.least(F.greatest((v - F.lit(lo)) / F.lit(width), F.lit(0.0)), F.lit(float(n)))
    df = df.withColumn(guess, F.when(v.isNotNull(), F.greatest(F.ceil(scaled) - F.lit(1), F.lit(0)).cast("long")))
    g = F.col(guess)
    lower_edge = F.lit(lo) + g.cast("double") * F.lit(width)
    upper_edge = F.lit(lo) + (g + F.lit(1)).cast("double") * F.lit(width)
    fixed = (
        F.when((v > upper_edge) & (g < F.lit(n - 1)), g + F.lit(1))
        .when((v <= lower_edge) & (g > F.lit(0)), g - F.lit(1))
        .otherwise(g)
    )
    return df.withColumn(out, fixed).drop(guess)


def spread_expr(x: Column, width: int = 32) -> Column:
    """Bit ``j`` of ``x`` (``width`` bits) moved to bit ``2j``: one flat expression, linear in ``width``."""
    out = None
    for j in range(width):
        term = F.shiftleft(F.shiftright(x, j).bitwiseAND(F.lit(1)), 2 * j)
        out = term if out is None else out.bitwiseOR(term)
    return out


def gather_expr(x: Column, width: int = 32) -> Column:
    """Inverse of ``spread_expr``: the even bits of ``x`` gathered into its low ``width`` bits."""
    out = None
    for j in range(width):
        term = F.shiftleft(F.shiftright(x, 2 * j).bitwiseAND(F.lit(1)), j)
        out = term if out is None else out.bitwiseOR(term)
    return out


def spread_bits(df: DataFrame, col: str, width: int = 32) -> DataFrame:
    """Move bit ``j`` of column ``col`` to bit ``2j``, in place."""
    return df.withColumn(col, spread_expr(F.col(col), width))


def compact_bits(df: DataFrame, col: str, width: int = 32) -> DataFrame:
    """Inverse of ``spread_bits``: gather the even bits of column ``col`` into its low half, in place."""
    return df.withColumn(col, gather_expr(F.col(col), width))


def with_cell_int(df: DataFrame, lat: Column | str, lon: Column | str, bits: int, out: str) -> DataFrame:
    """Add ``out``: the ``bits``-bit integer cell key (1 to 60 bits) of the point; null for a null point."""
    if not 1 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be between 1 and {MAX_BITS}, got {bits}")
    lon_bits, lat_bits = axis_bits(bits)
    x, y = _tmp(out + "_x"), _tmp(out + "_y")
    df = with_axis_index(df, lon, *LON_RANGE, lon_bits, x)
    if lat_bits:
        df = with_axis_index(df, lat, *LAT_RANGE, lat_bits, y)
    else:
        df = df.withColumn(y, F.when((F.col(lat) if isinstance(lat, str) else lat).isNotNull(), F.lit(0).cast("long")))
    df = spread_bits(spread_bits(df, x, lon_bits), y, max(lat_bits, 1))
    if bits % 2:
        code = F.col(x).bitwiseOR(F.shiftleft(F.col(y), 1))
    else:
        code = F.shiftleft(F.col(x), 1).bitwiseOR(F.col(y))
    return df.withColumn(out, code).drop(x, y)


def int_to_geohash(code: Column | str, chars: int) -> Column:
    """Spell a ``5 * chars``-bit cell key in base 32."""
    c = F.col(code) if isinstance(code, str) else code
    letters = [
        F.substring(F.lit(BASE32), (F.shiftright(c, 5 * (chars - 1 - i)).bitwiseAND(F.lit(31)) + F.lit(1)).cast("int"), 1)
        for i in range(chars)
    ]
    return F.concat(*letters)


def with_geohash(df: DataFrame, lat: Column | str, lon: Column | str, chars: int, out: str) -> DataFrame:
    """Add ``out``: the ``chars``-character geohash (1 to 12) of the point; null for a null point."""
    if not 1 <= chars <= 12:
        raise ValueError(f"chars must be between 1 and 12, got {chars}")
    code = _tmp(out + "_code")
    df = with_cell_int(df, lat, lon, 5 * chars, code)
    return df.withColumn(out, int_to_geohash(code, chars)).drop(code)


def geohash_to_int(key: Column | str) -> Column:
    """The integer of a valid geohash key (5 bits per character); callers validate the key first."""
    k = F.col(key) if isinstance(key, str) else key
    return F.aggregate(
        F.split(k, ""),
        F.lit(0).cast("long"),
        lambda acc, ch: acc * F.lit(32) + (F.instr(F.lit(BASE32), ch) - F.lit(1)).cast("long"),
    )


def with_cell_bounds(df: DataFrame, code: str, bits: int, prefix: str = "") -> DataFrame:
    """Add ``min_lat, min_lon, max_lat, max_lon`` of the ``bits``-bit cell key in column ``code``."""
    lon_bits, lat_bits = axis_bits(bits)
    x, y = _tmp(prefix + "bx"), _tmp(prefix + "by")
    if bits % 2:
        df = df.withColumn(x, F.col(code)).withColumn(y, F.shiftright(F.col(code), 1))
    else:
        df = df.withColumn(x, F.shiftright(F.col(code), 1)).withColumn(y, F.col(code))
    df = compact_bits(compact_bits(df, x, lon_bits), y, max(lat_bits, 1))
    lon_w = (LON_RANGE[1] - LON_RANGE[0]) / (1 << lon_bits)
    lat_w = (LAT_RANGE[1] - LAT_RANGE[0]) / (1 << lat_bits)
    return df.withColumns(
        {
            prefix + "min_lat": F.lit(LAT_RANGE[0]) + F.col(y).cast("double") * F.lit(lat_w),
            prefix + "min_lon": F.lit(LON_RANGE[0]) + F.col(x).cast("double") * F.lit(lon_w),
            prefix + "max_lat": F.lit(LAT_RANGE[0]) + (F.col(y) + F.lit(1)).cast("double") * F.lit(lat_w),
            prefix + "max_lon": F.lit(LON_RANGE[0]) + (F.col(x) + F.lit(1)).cast("double") * F.lit(lon_w),
        }
    ).drop(x, y)


def with_variable_depth_bounds(df: DataFrame, code: str, bits: str, prefix: str = "") -> DataFrame:
    """Bounds of an even-depth cell key whose bit count varies per row (column ``bits``).

    With an even depth both axes have ``bits / 2`` bits and longitude holds the odd bit positions.
    """
    x, y = _tmp(prefix + "vx"), _tmp(prefix + "vy")
    df = df.withColumn(x, F.shiftright(F.col(code), 1)).withColumn(y, F.col(code))
    df = compact_bits(compact_bits(df, x, 26), y, 26)
    cells = F.pow(F.lit(2.0), (F.col(bits) / F.lit(2)).cast("int"))
    lon_w = F.lit(LON_RANGE[1] - LON_RANGE[0]) / cells
    lat_w = F.lit(LAT_RANGE[1] - LAT_RANGE[0]) / cells
    return df.withColumns(
        {
            prefix + "min_lat": F.lit(LAT_RANGE[0]) + F.col(y).cast("double") * lat_w,
            prefix + "min_lon": F.lit(LON_RANGE[0]) + F.col(x).cast("double") * lon_w,
            prefix + "max_lat": F.lit(LAT_RANGE[0]) + (F.col(y) + F.lit(1)).cast("double") * lat_w,
            prefix + "max_lon": F.lit(LON_RANGE[0]) + (F.col(x) + F.lit(1)).cast("double") * lon_w,
        }
    ).drop(x, y)


def with_centre(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add centre ``lat, lon`` and half-sizes ``lat_err, lon_err`` from the bounds columns."""
    p = prefix
    return df.withColumns(
        {
            p + "lat": (F.col(p + "min_lat") + F.col(p + "max_lat")) / F.lit(2.0),
            p + "lon": (F.col(p + "min_lon") + F.col(p + "max_lon")) / F.lit(2.0),
            p + "lat_err": (F.col(p + "max_lat") - F.col(p + "min_lat")) / F.lit(2.0),
            p + "lon_err": (F.col(p + "max_lon") - F.col(p + "min_lon")) / F.lit(2.0),
        }
    )


def polygon_feature(
    min_lat: str, min_lon: str, max_lat: str, max_lon: str, properties: Column, counter_clockwise: bool = False
) -> Column:
    """A GeoJSON Feature (as JSON text) with the cell's box as a five-point ring.

    By default the ring runs SW, NW, NE, SE, SW in ``[lon, lat]`` order (clockwise), the order the map
    draws; ``counter_clockwise=True`` gives the SW, SE, NE, NW, SW order that RFC 7946 asks of exterior
    rings.
    """
    def pt(lon: str, lat: str) -> Column:
        return F.array(F.col(lon), F.col(lat))

    corners = [pt(min_lon, min_lat), pt(min_lon, max_lat), pt(max_lon, max_lat), pt(max_lon, min_lat), pt(min_lon, min_lat)]
    ring = F.array(*(corners[::-1] if counter_clockwise else corners))
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
            properties.alias("properties"),
        )
    )
