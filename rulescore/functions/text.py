"""Column helpers for survey text: blanks, white space, tri-state answers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers read as true / false by tri-state cleaning (compared trimmed and
# lower-cased).  Anything else, "unknown" and blanks included, is NULL.
YES_TOKENS = ("yes", "true")
NO_TOKENS = ("no", "false")

# Any run of Unicode white space (tabs, line breaks, no-break spaces).
_WS_RUN = r"(?U)\s+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def known_text(c: str | Column) -> Column:
    """Trimmed text, case kept; NULL when blank or the word 'unknown'."""
    t = F.trim(col(c))
    return F.when((t != "") & (F.lower(t) != "unknown"), t)


def lower_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; NULL when blank or 'unknown'."""
    t = F.lower(F.trim(col(c)))
    return F.when(~t.isin("", "unknown"), t)


def looked_up(c: str | Column, values: Mapping[str, object]) -> Column:
    """The value of the trimmed, lower-cased text; NULL when it has none.

    Spark repeats an expression wherever it is used, so a chain of tests would
    trim and lower-case each answer once a test.
    """
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.try_element_at(pairs, F.lower(F.trim(col(c))))


def domain(c: str | Column, allowed: Iterable[str]) -> Column:
    """Trimmed, lower-cased text when it is one of ``allowed``, else NULL."""
    return looked_up(c, {a: a for a in allowed})


def tristate(
    c: str | Column, yes: Iterable[str] = YES_TOKENS, no: Iterable[str] = NO_TOKENS
) -> Column:
    """Free-text answer to a nullable boolean: yes-tokens true, no-tokens false."""
    return looked_up(c, {n: False for n in no} | {y: True for y in yes})


def collapse_whitespace(c: str | Column) -> Column:
    """Every run of Unicode white space becomes one space; ends are stripped."""
    return F.trim(F.regexp_replace(col(c), _WS_RUN, " "))


def number(c: str | Column) -> Column:
    """Trimmed text read as a double, NULL unless it is a plain decimal number.

    A cast alone would also take `75d`, `0x1p3` and `NaN`.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.try_cast("double"))


def whole_number(c: str | Column, default: int | None = None) -> Column:
    """Trimmed text read as a whole number (int); ``default`` when not one."""
    t = F.trim(col(c))
    v = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return v if default is None else F.coalesce(v, F.lit(default))


def sorted_reasons(*checks: tuple[Column, str]) -> Column:
    """Array of reason names whose check is true, sorted, without repeats."""
    arr = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
