"""Using arrays, and exploding them, without duplicating their expressions.

For ``inline`` and ``explode`` Spark infers a ``size(array) > 0`` filter and
pushes it below the projections that build the array, which copies the whole
array expression into the filter.  ``inline_outer`` gets no inferred filter;
the one padding row it emits for an empty array is dropped by a NOT NULL test
on a field that is never NULL in a real entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_structs(
    df: DataFrame, keep: Sequence[str | Column], array: str | Column, marker: str
) -> DataFrame:
    """One row per entry of ``array`` (structs) with the ``keep`` columns.

    ``marker`` names a struct field that is never NULL in a real entry.
    """
    arr = F.col(array) if isinstance(array, str) else array
    return df.select(*keep, F.inline_outer(arr)).filter(F.col(marker).isNotNull())


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row.

    Spark copies an expression into the place where it is used, even into a
    function that runs for every member.  As an element of a list it isn't.
    """
    return F.transform(F.array(value), use)[0]
