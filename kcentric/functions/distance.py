"""Euclidean distance expressions.

The squared distance adds ``(a[i] - b[i])**2`` in coordinate order, in double
precision, and the distance is its square root. The order matters: a change
in the last bit can flip a tie or a radius test, and with it every later
choice of the clustering algorithms. The NumPy code in the grouped operators
adds the same terms in the same order, so both paths agree bit for bit.

When the dimension is known the sum is unrolled, which keeps the expression
inside whole-stage code generation; otherwise a higher-order ``aggregate``
over ``zip_with`` is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def sq_dist_expr(a: Column, b: Column, dim: int | None = None) -> Column:
    """Squared distance between two ``array<double>`` columns."""
    if dim is None:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    total = None
    for i in range(dim):
        diff = a[i] - b[i]
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def sq_dist_to_literal(a: Column | Sequence[Column], center: Sequence[float]) -> Column:
    """Squared distance to a fixed point from an ``array<double>`` column, or
    from a list of per-coordinate columns (see :func:`with_coordinates`)."""
    total = None
    for i, c in enumerate(center):
        x = a[i] if isinstance(a, (list, tuple)) else a[i]
        diff = x - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def dist_expr(a: Column, b: Column, dim: int | None = None) -> Column:
    """Euclidean distance between two ``array<double>`` columns."""
    return F.sqrt(sq_dist_expr(a, b, dim))


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def coords_ok(coords: Column, dim: int | None = None) -> Column:
    """True when the list is non-null, has ``dim`` entries (if given) and all are finite."""
    if dim is None:
        ok = coords.isNotNull() & F.forall(coords, _finite)
    else:
        ok = coords.isNotNull() & (F.size(coords) == F.lit(dim))
        for i in range(dim):
            ok = ok & _finite(F.get(coords, i))
    return F.coalesce(ok, F.lit(False))


def checked_coords(coords: Column, dim: int | None = None, what: str = "point") -> Column:
    """``coords`` unchanged, or a query failure when the list is unusable.

    Every distance computed from the returned column carries the check, so
    Catalyst cannot prune it away while the distance is needed.
    """
    msg = (
        f"{what} coordinates must be {dim} finite numbers"
        if dim is not None
        else f"{what} coordinates must be finite numbers"
    )
    return F.when(coords_ok(coords, dim), coords).otherwise(F.raise_error(F.lit(msg)))


def with_coordinates(df, coords: Column, dim: int, what: str = "point", prefix: str = "_x"):
    """``df`` plus one double column per coordinate of the checked ``coords``.

    Distances to many fixed centers then read plain columns, and the
    coordinate check runs once per row instead of once per term; the
    generated code stays small enough for whole-stage compilation.
    Returns the frame and the coordinate columns.
    """
    checked = df.withColumn(prefix + "c", checked_coords(coords, dim, what))
    names = [f"{prefix}{i}" for i in range(dim)]
    out = checked.select("*", *[F.col(prefix + "c")[i].alias(n) for i, n in enumerate(names)]).drop(
        prefix + "c"
    )
    return out, [F.col(n) for n in names]


def nearest_of(
    coords: Column | Sequence[Column],
    centers: Sequence[tuple[int, Sequence[float]]],
    by: str = "dist",
) -> Column:
    """Struct ``(d, idx)`` of the nearest fixed center, ``d`` being dist or sq_dist.

    ``centers`` is a list of ``(center_idx, coords)``. Comparing
    ``struct(d, idx)`` with ``least`` picks the smallest distance and, on
    equal distances, the lowest ``center_idx``. With ``by='dist'`` the
    comparison uses the rooted distance; with ``by='sq'`` the squared one.
    """
    if not centers:
        raise ValueError("at least one center is required")
    keyed = []
    for idx, c in centers:
        sq = sq_dist_to_literal(coords, c)
        d = F.sqrt(sq) if by == "dist" else sq
        keyed.append(F.struct(d.alias("d"), F.lit(int(idx)).cast("int").alias("idx")))
    return keyed[0] if len(keyed) == 1 else F.least(*keyed)
