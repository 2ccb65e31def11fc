"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrow_function(result: str, prepare: Callable[[], Callable[[pa.Array], pa.Array]]):
    """A column function over Arrow batches.

    ``prepare`` runs once per task and returns the function that turns one
    batch of values into one batch of results of type ``result``.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evaluate = prepare()
        for batch in batches:
            yield evaluate(batch)

    return F.arrow_udf(run, result)


def arrow_function_in_parts(result: str, prepare: Callable[[], Callable[[pa.Array], Iterator[pa.Array]]]):
    """Like ``arrow_function``, for results that take much memory.

    The function that ``prepare`` returns yields the results of a batch in parts. Each part
    leaves the Python worker before the next one is made.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evaluate = prepare()
        for batch in batches:
            yield from evaluate(batch)

    return F.arrow_udf(run, result)


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add fields of a struct column; they replace columns of the same name."""
    kept = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return (df.select(*kept, struct.alias("_fields"))
            .select(*kept, *[F.col("_fields")[n].alias(n) for n in names]))
