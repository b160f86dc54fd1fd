"""Column functions. All build native Spark expressions and accept columns or column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions into columns, like ``selectExpr`` but for use in ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]
