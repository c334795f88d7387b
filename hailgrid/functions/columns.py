"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import cache, reduce, wraps
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def memoized(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache a large expression across calls with the same column names.

    Each expression node takes several Py4J calls to build, which a streaming job would otherwise
    repeat on every trigger. Only the expression is cached, never any data.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


@memoized
def all_present(*values: ColumnOrName) -> Column:
    """Return whether all values are non-null."""
    return reduce(and_, (as_column(value).isNotNull() for value in values))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether `pattern` matches the entire text; `$` would accept a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` once however often `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` as a top-level column that downstream filters read instead of recomputing.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. The optimizer cannot push such a filter below a generator.
    """
    return explode(array(value))
