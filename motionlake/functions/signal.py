"""Column expressions for acceleration signals and value validation."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from motionlake.schema import AXES

GRAVITY = 9.81
# A magnitude above 40 m/s^2 is a sensor artefact rather than user motion.
SPIKE_POWER_THRESHOLD = 1600


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return all_of(col(column).isNotNull() for column in columns)


def all_finite(*columns: str) -> Column:
    """Return true if no column is null, NaN or infinite. Spark orders NaN above infinity."""
    return all_of(F.abs(column) < math.inf for column in columns)


def squared_length(components: Iterable[Column]) -> Column:
    return reduce(operator.add, [component * component for component in components])


def power() -> Column:
    """Return the squared acceleration magnitude, x^2 + y^2 + z^2."""
    return squared_length(col(axis) for axis in AXES)


def magnitude() -> Column:
    """Return the acceleration magnitude, which is independent of device orientation."""
    return sqrt(power())


def is_spike() -> Column:
    return power() > SPIKE_POWER_THRESHOLD
