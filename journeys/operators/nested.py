"""Schema-driven operators for nested data, independent of the session domain.

They walk ``df.schema`` on the driver (metadata only) and emit one ``select``
per step, so Catalyst sees plain projections and generators it can prune and
push filters through.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NameCollision(ValueError):
    """Two column paths flatten to the same output name."""


def _top(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def explode_keep_empty(df: DataFrame, column: str) -> DataFrame:
    """One row per element of array ``column``, in place.

    A NULL or empty array still yields one row, with NULL in ``column``; all
    other columns repeat on every row.
    """
    return df.select(
        *[
            F.explode_outer(_top(f.name)).alias(f.name) if f.name == column else _top(f.name)
            for f in df.schema.fields
        ]
    )


def _struct_leaves(
    name: str, dtype: T.DataType, expr: Column, sep: str
) -> list[tuple[str, Column]]:
    if isinstance(dtype, T.StructType):
        leaves: list[tuple[str, Column]] = []
        for child in dtype.fields:
            leaves.extend(
                _struct_leaves(f"{name}{sep}{child.name}", child.dataType, expr.getField(child.name), sep)
            )
        return leaves
    return [(name, expr)]


def _check_unique(names: Iterable[str]) -> None:
    seen: dict[str, int] = {}
    for n in names:
        key = n.lower()
        seen[key] = seen.get(key, 0) + 1
    clashes = sorted(k for k, v in seen.items() if v > 1)
    if clashes:
        raise NameCollision(f"flattened column names collide: {', '.join(clashes)}")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift every struct leaf, at any depth, to a top-level ``parent_child`` column.

    Arrays and maps stay as they are, columns keep schema order, and a NULL
    struct gives NULL leaves. Two paths that map to one name (``a.b`` and a
    column ``a_b``) raise :class:`NameCollision` instead of producing output.
    """
    pairs: list[tuple[str, Column]] = []
    for field in df.schema.fields:
        pairs.extend(_struct_leaves(field.name, field.dataType, _top(field.name), sep))
    _check_unique(n for n, _ in pairs)
    return df.select(*[expr.alias(n) for n, expr in pairs])


def sanitize_names(df: DataFrame, old: str = "-", new: str = "_") -> DataFrame:
    """Replace ``old`` with ``new`` in top-level column names, in one projection."""
    names = [f.name.replace(old, new) for f in df.schema.fields]
    _check_unique(names)
    return df.toDF(*names)


def flatten_nested(df: DataFrame, sep: str = "_", arrays: Collection[str] | None = None) -> DataFrame:
    """Flatten completely: outer-explode every array and lift every struct leaf.

    Repeats until no struct or array is left, whether or not the top level
    holds an array, then replaces ``-`` with ``_`` in names. Empty or NULL
    arrays keep their row (with NULLs), and sibling arrays multiply rows, as
    a lateral outer join of each would. Only one generator is allowed per
    projection, so each array gets its own ``select``.

    ``arrays`` limits which arrays are exploded, by their flattened names (such as
    ``hit`` and ``hit_customDimensions``); all others stay arrays and multiply nothing.
    """

    def explodes(field: T.StructField) -> bool:
        return isinstance(field.dataType, T.ArrayType) and (arrays is None or field.name in arrays)

    while any(isinstance(f.dataType, T.StructType) or explodes(f) for f in df.schema.fields):
        df = flatten_structs(df, sep)
        for field in filter(explodes, df.schema.fields):
            df = explode_keep_empty(df, field.name)
    return sanitize_names(df)
