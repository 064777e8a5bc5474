"""Validate, parse and normalize the film identifiers used by the sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    regexp_substr,
    when,
)

from reelgap.functions import ColumnOrName, as_column

# Patterns end in \z because $ would also accept a trailing newline.
TITLE_ID_PATTERN = r"^tt[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]{1,18}\z"

# The prefix of knowledge graph blank nodes (unknown values), and the text before the id in a catalogue URL.
BLANK_NODE_PREFIX = "<http://graph.example/.well-known/genid/"
CATALOG_URL_MARKER = "catalog.example/movie/"


def is_title_id(text: ColumnOrName) -> Column:
    return as_column(text).rlike(TITLE_ID_PATTERN)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for anything else."""
    text = as_column(text)
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def format_title_id(digits: ColumnOrName) -> Column:
    """Format ``502`` or ``0000502`` as ``tt0000502``. Longer numbers are not truncated; invalid input returns null."""
    digits = as_column(digits)
    unpadded = ltrim(digits, lit("0"))
    padded = lpad(unpadded, greatest(length(unpadded), lit(7)), "0")
    return when(digits.rlike(DIGITS_PATTERN), concat(lit("tt"), padded))


def parse_dirty_id(text: ColumnOrName, url_marker: str = CATALOG_URL_MARKER) -> Column:
    """Extract a catalogue id from ``123``, ``123-some-name`` or a catalogue URL. Return null for anything else."""
    id_pattern = rf"^[0-9]++(?=-|\z)|(?<=\Q{url_marker}\E)[0-9]+"
    return regexp_substr(text, lit(id_pattern)).try_cast("bigint")


def null_if_blank_node(
    text: ColumnOrName, blank_prefix: str = BLANK_NODE_PREFIX
) -> Column:
    """Replace empty strings and knowledge graph blank nodes with null."""
    text = as_column(text)
    return when((text != "") & ~text.startswith(blank_prefix), text)
