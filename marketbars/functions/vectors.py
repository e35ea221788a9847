"""Vector operations on `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, avg, lit, sqrt, zip_with


def subtract(left: Column, right: Column) -> Column:
    """Return the element-wise difference of two vectors."""
    return zip_with(left, right, lambda a, b: a - b)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def mean_vector(vector: Column, length: int) -> Column:
    """Aggregate vectors of the given length into their element-wise mean."""
    return array(*(avg(vector[i]) for i in range(length)))
