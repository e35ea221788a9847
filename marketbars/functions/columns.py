"""Small helpers for combining columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, array_position, col, explode, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in col_names))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a plain projection into every filter, which would parse each row
    several times. The generator acts as a pushdown barrier.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once no matter how often `body` references it."""
    return aggregate(array(), expr, lambda acc, _: acc, body)


def index_of(names: Column, name: str) -> Column:
    """Return the first zero-based index of `name`, or -1 if absent (where `get` returns null)."""
    return array_position(names, name).cast("int") - 1
