"""Several tables of different shapes read as one input tagged by source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(
    sources: Mapping[str, DataFrame], keep: Iterable[str] | None = None,
    tag: str = "source_table",
) -> DataFrame:
    """Union all of the tagged sources, keeping only the chosen ones.

    The tag is a literal per branch, so the filter on it removes whole
    branches at planning time and unkept tables are never scanned.
    """
    names = list(sources)
    if not names:
        raise ValueError("no sources")
    kept = set(names if keep is None else keep)
    unknown = kept - set(names)
    if not kept or unknown:
        raise ValueError(f"keep must be a non-empty subset of {names}")
    out = None
    for name in names:
        branch = sources[name].withColumn(tag, F.lit(name))
        out = branch if out is None else out.unionByName(branch, allowMissingColumns=True)
    return out.filter(F.col(tag).isin(sorted(kept)))
