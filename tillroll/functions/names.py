"""Column-name normalisation: the silver layer's spelling of column names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Characters that become an underscore when a name is normalised.
_SEPARATORS = re.compile(r"[ \-.]")


class ColumnNameCollision(ValueError):
    """Two source columns normalise to the same name."""


def normalize_name(name: str) -> str:
    """Lower-case a name and turn every space, '-' and '.' into '_'.

    Camel case is not split: ``StockCode`` becomes ``stockcode`` and
    ``Customer ID`` becomes ``customer_id``.
    """
    return _SEPARATORS.sub("_", name.lower())


def normalized_names(names: list[str]) -> list[str]:
    """Normalise a list of names, raising if two of them collide."""
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ColumnNameCollision(
                f"columns {seen[dst]!r} and {src!r} both normalise to {dst!r}")
        seen[dst] = src
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection."""
    return df.toDF(*normalized_names(df.columns))
