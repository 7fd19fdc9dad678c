"""Marked stretches of text: ``kind``, ``start`` and ``end`` in code points, end exclusive, and ``score``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def find_spans(text: Column, finder: Callable[[str], list[tuple[str, int, int, float]]]) -> Column:
    """The spans that ``finder`` returns for each text; a missing text counts as empty."""

    @F.pandas_udf(SPANS)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in finder(t or "")] for t in batch], dtype=object
            )

    return found(text)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
