"""Merging several survey tables on shared keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import require_columns

JOIN_TYPES = ("left", "inner", "right", "outer", "full")


def shared_key(keys: Sequence[str], types: Mapping[str, str], table: str, null_safe: bool) -> Column:
    """All key columns as one value. Equal keys are equal values, nulls included.

    Without ``null_safe``, a key with a null also carries its table's name,
    so it equals no key of another table.
    """
    parts = [F.col(k).cast(types[k]).alias(k) for k in keys]
    if not null_safe:
        has_null = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
        parts.append(F.when(has_null, F.lit(table)).alias("_table"))
    return F.struct(*parts).alias("_key")


def merge_tables(tables: Mapping[str, DataFrame], keys: Sequence[str], *, base_table: str | None = None,
                 how: str = "left", null_safe: bool = True, validate: bool = True) -> DataFrame:
    """Join the tables on ``keys``, the base table first and the others in name order.

    The base defaults to the first name. A column that several tables have is
    supplied by the first of them alone. Repeated keys multiply rows, as in
    any relational join. With ``null_safe`` (the default) null keys match
    each other. With ``validate``, an empty result is an error (this runs a
    small job).
    """
    if not tables or not keys:
        raise ValueError("merge_tables needs tables and a key to join them on")
    if how not in JOIN_TYPES:
        raise ValueError(f"{how!r} is no way to join; use one of {JOIN_TYPES}")
    base = base_table or min(tables)
    if base not in tables:
        raise ValueError(f"Base table {base!r} is not among {sorted(tables)}")
    order = sorted(tables, key=lambda name: (name != base, name))
    supplier = {column: name for name in reversed(order) for column in require_columns(tables[name], keys, name).columns}
    types = dict(tables[base].dtypes)

    parts = [tables[name].select(shared_key(keys, types, name, null_safe), *[
        c for c in tables[name].columns if supplier[c] == name and c not in keys]) for name in order]
    merged = reduce(lambda left, right: left.join(right, "_key", how), parts)
    columns = dict.fromkeys(c for name in order for c in tables[name].columns)
    merged = merged.select(*[F.col("_key")[c].alias(c) if c in keys else F.col(c) for c in columns])
    if validate and merged.isEmpty():
        raise ValueError(f"merging {order} on {list(keys)} gives an empty table")
    return merged
