"""Normalize film names into join keys that match across spelling variants."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    substr,
    translate,
    when,
)

from reelgap.functions import ColumnOrName, as_column

# English, French, Spanish, Portuguese, Italian and German articles that catalogues drop or move to the end.
ARTICLES = (
    "the",
    "a",
    "an",
    "le",
    "la",
    "les",
    "l",
    "el",
    "los",
    "las",
    "o",
    "os",
    "il",
    "der",
    "die",
    "das",
)

# Maps precomposed lowercase Latin letters to their base letters, using Unicode NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def name_key(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase letters and digits, removing accents and any leading or trailing article."""
    article_pattern = "|".join(ARTICLES)
    unaccented = translate(
        lower(name), "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    # translate() is slow, so skip it for ASCII names, which are the majority.
    normalized = when(octet_length(name) == length(name), lower(name)).otherwise(
        unaccented
    )
    strip_pattern = rf"(?U)^\W*(?:{article_pattern})[\s'’]+(?=\w)|,\s*(?:{article_pattern})\W*\z|[^\p{{L}}\p{{N}}]"
    return regexp_replace(replace(normalized, lit("&"), lit("and")), strip_pattern, "")


def remove_char_at(key: ColumnOrName, position: ColumnOrName) -> Column:
    """Remove the character at a 1-based position. Position 0 leaves the key unchanged."""
    key = as_column(key)
    position = as_column(position)
    return concat(left(key, position - 1), substr(key, position + 1))
