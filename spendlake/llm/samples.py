"""Bounded samples drawn from a table by a hash of the id."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drawn(rows: DataFrame, size: int, seed: int, id_col: str = "doc_id", among: DataFrame | None = None) -> DataFrame:
    """At most about ``size`` of ``rows``: those whose hashed ids are smallest,
    of all ids or of those in ``among``.

    Only the ids are sorted; the rows are then picked by a semi-join whose
    small side holds ``size`` ids at most. The same table gives the same
    sample at any parallelism. Rows without an id are not drawn.
    """
    ids = (rows if among is None else among).select(id_col).where(F.col(id_col).isNotNull())
    first = ids.orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(size)
    return rows.join(F.broadcast(first), id_col, "left_semi")


def id_bounds(rows: DataFrame, column: str, parts: int, count: int, each: int = 16) -> list[int]:
    """Ascending bounds that cut the values of a bigint ``column`` into about
    ``parts`` ranges of equally many rows, wherever the values lie.

    They come from a sample of about ``each`` values per part, picked by a hash,
    so the same table gives the same bounds at any parallelism.
    """
    if parts < 2:
        return []
    share = min(1.0, each * parts / max(1, count))
    chosen = F.shiftrightunsigned(F.xxhash64(F.lit("bounds"), column), 11) < int(share * (1 << 53))
    values = rows.where(chosen).agg(F.sort_array(F.collect_list(column))).first()[0]  # nulls aren't collected
    return sorted({values[i * len(values) // parts] for i in range(1, parts)}) if values else []


def bounds_passed(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are not above ``value``, by bisection."""
    held = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))))
    further = lambda at, step: at + F.when(F.get(held, at + step - 1) <= value, step).otherwise(0)
    return F.aggregate(steps, F.lit(0), further) if bounds else F.lit(0)
