"""Boolean predicates over any number of columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import sql


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null.

    ``dropna`` uses a single equivalent predicate, but the optimizer infers a variant of it for every
    subset of the columns that is later aliased. With 18 features, planning takes longer than the job.
    """
    return F.expr(
        " AND ".join(f"{sql.column(name)} IS NOT NULL" for name in columns) or "true"
    )
