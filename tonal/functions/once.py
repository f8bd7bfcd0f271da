"""Keep an expensive column computed once per row.

Catalyst pushes a filter below the projections that feed it and substitutes each projected
expression into the filter. For a cheap column that is free; for a JSON parse or the cleaning
chain it means the work is done again inside the filter, and nested text steps multiply.
Catalyst never pushes a filter through a projection holding a non-deterministic expression, so
guarding the expression with ``spark_partition_id() >= 0`` (always true, and constant within a
task) pins it in its own projection: it is computed once and filters run on its result.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def computed_once(expr: Column) -> Column:
    return F.when(F.spark_partition_id() >= 0, expr)


def computed_once_sql(expr: str) -> str:
    return f"CASE WHEN spark_partition_id() >= 0 THEN {expr} END"
