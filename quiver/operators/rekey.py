"""Text keys for a collection whose keys are integers."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def text_key(key: Column, prefix: str) -> Column:
    """The text key that stands for an integer key; null stays null."""
    return F.concat(F.lit(prefix), key.cast("string"))


def with_text_keys(rows: DataFrame, prefix: str, pk: str = "pk", references: Sequence[str] = ()) -> DataFrame:
    """``rows`` with text keys in ``pk`` and in every element of the arrays
    ``references``, whether or not a row has that key."""
    return rows.withColumns({pk: text_key(F.col(pk), prefix), **{
        name: F.transform(name, lambda key: text_key(key, prefix)) for name in references}})
