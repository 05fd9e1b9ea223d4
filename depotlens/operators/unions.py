"""Set operators over result pieces that share a grain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(pieces: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Stack unlike results, each tagged, with missing columns padded by nulls."""
    out = None
    for name, df in pieces.items():
        tagged = df.select(F.lit(name).alias(tag), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def union_then_sum(pieces: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge facts measured on the same keys: pad each with zeros, then sum."""
    measures: list[str] = []
    for df in pieces:
        measures += [c for c in df.columns if c not in keys and c not in measures]
    padded = None
    for df in pieces:
        cols = [F.col(k) for k in keys] + [
            F.col(m) if m in df.columns else F.lit(0).alias(m) for m in measures]
        part = df.select(*cols)
        padded = part if padded is None else padded.unionByName(part)
    return padded.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def union_with_fallback(primary: DataFrame, fallback: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary rows, plus fallback rows only for keys the primary lacks."""
    missing = fallback.join(primary.select(*keys).distinct(), list(keys), "left_anti")
    return primary.unionByName(missing, allowMissingColumns=True)
