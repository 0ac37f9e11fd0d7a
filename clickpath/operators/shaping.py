"""Plan shaping shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.messages import only_object, parse_marked


def computed_once(df: DataFrame, derived: list[str]) -> DataFrame:
    """``df`` unchanged, with the ``derived`` columns fixed at this point of the plan.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their expressions; a filter on parsed fields then
    splits the line once per field and the projection splits it again, and a
    filter on a decryption result runs the cipher twice.  A ``Generate`` over a
    one-element array is a boundary filters are not pushed through, so the
    derived expressions run exactly once per row.  The other columns pass
    beside the generator, where Spark can still prune them from the scan.
    """
    passed = [c for c in df.columns if c not in derived]
    fixed = df.select(*passed, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))
    return fixed.select(*df.columns)


def with_object(df: DataFrame, value: str, fields: str, name: str) -> DataFrame:
    """``df`` with ``name``: the struct of ``fields`` of a text column that is one JSON object, null for other text."""
    parsed = computed_once(df.withColumn(name, parse_marked(F.col(value), fields)), [name])
    return parsed.withColumn(name, only_object(F.col(name), F.col(value)))
