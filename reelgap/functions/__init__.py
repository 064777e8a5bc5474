"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value
