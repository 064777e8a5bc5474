"""Split, clean and join text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from reelgap.functions import ColumnOrName, as_column

# A CSV field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
# The quantifiers are possessive, so a field of any length matches without backtracking.
CSV_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'"{CSV_QUOTED_TEXT}"|(?!")[^,]*+'


def empty_to_null(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text != "", text)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def join_values(values: ColumnOrName, separator: str) -> Column:
    """Join an array of any element type into a string. A null array returns an empty string."""
    return concat_ws(separator, as_column(values).cast("array<string>"))


def genre_entries(genres: ColumnOrName) -> Column:
    """Split a comma-separated string and trim spaces, keeping duplicates and empty entries."""
    return split(trim(genres), " *, *")


def distinct_genres(genres: ColumnOrName) -> Column:
    """Return the distinct non-empty entries of a comma-separated string, or an empty array for null."""
    return array_distinct(array_remove(genre_entries(coalesce(genres, lit(""))), ""))


def split_csv(record: ColumnOrName) -> Column:
    """Split a CSV record into fields, keeping quotes. Null if a quoted field is unclosed or has trailing text."""
    terminated = concat(record, lit(","))
    fields = regexp_extract_all(terminated, lit(rf"\G({CSV_FIELD}),"), 1)
    is_well_formed = terminated.rlike(rf"^(?:(?:{CSV_FIELD}),)*+\z")
    return when(~as_column(record).contains('"'), split(record, ",")).when(
        is_well_formed, fields
    )


def unquote_csv(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record with ``split_csv`` and unquote each field."""
    return transform(split_csv(record), unquote_csv)
