"""Column expressions for comparing and hashing rows."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, when, xxhash64


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def differing_fields(left: str, right: str, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    return concat_ws(
        ",",
        *(
            when(expr(f"NOT `{left}`.`{name}` <=> `{right}`.`{name}`"), lit(name))
            for name in field_names
        ),
    )


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns.

    Spark's hash skips nulls, so null flags are included to distinguish `(null, 1)` from `(1, null)`.
    """
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))
