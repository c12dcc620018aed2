"""Box geometry as Spark column expressions.

All functions build JVM-side expressions, so they stay inside whole-stage
code generation.  Boxes are either corner boxes (``x_min, y_min, x_max,
y_max``) or centre boxes (``cx, cy, w, h``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def corners_of_centre(cx: Column, cy: Column, w: Column, h: Column):
    """Corners (x_min, y_min, x_max, y_max) of a centre box."""
    return (cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2)


def intersection(a, b) -> Column:
    """Overlap area of two corner boxes given as 4-tuples of columns; 0 when apart."""
    ow = F.least(a[2], b[2]) - F.greatest(a[0], b[0])
    oh = F.least(a[3], b[3]) - F.greatest(a[1], b[1])
    return F.greatest(ow, F.lit(0)) * F.greatest(oh, F.lit(0))


def area(box) -> Column:
    return (box[2] - box[0]) * (box[3] - box[1])


def iou(a, b) -> Column:
    """Intersection over union of two corner boxes, 0 when the union is 0."""
    inter = intersection(a, b)
    union = area(a) + area(b) - inter
    return F.coalesce(F.try_divide(inter.cast("double"), union.cast("double")), F.lit(0.0))


def box_cols(prefix: str = "", names=("x_min", "y_min", "x_max", "y_max")):
    """The corner columns of a (possibly prefixed) box as a tuple of columns."""
    return tuple(F.col(f"{prefix}{n}") for n in names)


def long_box(box):
    """Corner columns widened to bigint so areas cannot overflow."""
    return tuple(c.cast("long") for c in box)


def centre_box(prefix: str = ""):
    """Corner tuple of a centre box stored as ``cx, cy, w, h`` columns."""
    return corners_of_centre(
        F.col(f"{prefix}cx"), F.col(f"{prefix}cy"), F.col(f"{prefix}w"), F.col(f"{prefix}h")
    )


def trunc_int(c: Column) -> Column:
    """Truncation toward zero, as C integer conversion does (Spark casts truncate)."""
    return c.cast("int")


def int_centre(lo: Column, hi: Column) -> Column:
    """Integer centre of two pixel edges: trunc((lo + hi) / 2)."""
    return ((lo.cast("long") + hi.cast("long")) / 2).cast("int")


def exact_centre(lo: Column, hi: Column) -> Column:
    """Fractional centre of two pixel edges: (lo + hi) / 2."""
    return (lo.cast("double") + hi.cast("double")) / 2


def _grid_cells(df: DataFrame, cell: float) -> DataFrame:
    """One row per grid cell a corner box touches (columns ``_gx``, ``_gy``)."""
    gx = F.sequence(F.floor(F.col("x_min") / cell), F.floor(F.col("x_max") / cell))
    gy = F.sequence(F.floor(F.col("y_min") / cell), F.floor(F.col("y_max") / cell))
    return df.withColumn("_gx", F.explode(gx)).withColumn("_gy", F.explode(gy))


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    cell: float,
    left_cols: list[str],
    right_cols: list[str],
    la: str = "a_",
    rb: str = "b_",
) -> DataFrame:
    """Pairs of corner boxes with a positive-area intersection, each pair once.

    Both inputs have ``keys`` and corner columns ``x_min, y_min, x_max,
    y_max``.  Boxes are spread over a grid of ``cell``-sized squares and
    joined on ``keys`` plus the cell, so only boxes that share a cell meet;
    a pair is kept only in the cell holding the top-left corner of its
    intersection, so it appears once.  Output columns are the keys, then the
    listed columns and corners of each side with prefixes ``la`` and ``rb``.
    """
    corners = ["x_min", "y_min", "x_max", "y_max"]

    def side(df, cols, prefix):
        wanted = list(dict.fromkeys([*cols, *corners]))
        sel = [F.col(k) for k in keys] + [F.col(c).alias(prefix + c) for c in wanted]
        renamed = df.select(*sel)
        gridded = _grid_cells(
            renamed.withColumnsRenamed({prefix + c: c for c in corners}), cell
        ).withColumnsRenamed({c: prefix + c for c in corners})
        return gridded

    a = side(left, left_cols, la)
    b = side(right, right_cols, rb)
    joined = a.join(b, on=[*keys, "_gx", "_gy"], how="inner")
    ab = box_cols(la)
    bb = box_cols(rb)
    ix = F.greatest(ab[0], bb[0])
    iy = F.greatest(ab[1], bb[1])
    return (
        joined.filter(intersection(ab, bb) > 0)
        .filter((F.floor(ix / cell) == F.col("_gx")) & (F.floor(iy / cell) == F.col("_gy")))
        .drop("_gx", "_gy")
    )
