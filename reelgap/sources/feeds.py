"""Give types to sources whose values are too dirty to trust to a file reader.

The line feeds keep their bad lines, marked by ``is_good``, so that a job can set them aside.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, get, when

from reelgap.functions.dates import parse_iso_date
from reelgap.functions.ids import (
    BLANK_NODE_PREFIX,
    CATALOG_URL_MARKER,
    null_if_blank_node,
    parse_digits,
    parse_dirty_id,
)
from reelgap.functions.text import csv_fields, empty_to_null

OLD_MOVIE_LIST = "ml1_movies"
NEW_MOVIE_LIST = "ml32_movies"
BOX_OFFICE = "box_office"

LINE_COLUMNS = ("feed", "file_name", "line_no", "raw_line")


def parse_titles(basics: DataFrame) -> DataFrame:
    """Turn the 0/1 adult flag into a boolean; any other value gives null."""
    flag = col("is_adult")
    return basics.withColumn("is_adult", when(flag.isin(0, 1), flag == 1))


def parse_id_export(
    export: DataFrame,
    blank_prefix: str = BLANK_NODE_PREFIX,
    url_marker: str = CATALOG_URL_MARKER,
) -> DataFrame:
    """Null the export's unknown values and recover numeric catalogue ids. Repeats and case stay."""
    return export.select(
        null_if_blank_node("imdb", blank_prefix).alias("title_id"),
        null_if_blank_node("lb", blank_prefix).alias("slug"),
        parse_dirty_id("tmdb", url_marker).alias("tmdb_id"),
    )


def parse_old_movie_list(lines: DataFrame) -> DataFrame:
    """Parse headerless ``id::title::genres`` lines."""
    return _parse_movie_fields(lines.withColumn("fields", F.split("raw_line", "::")))


def parse_new_movie_list(lines: DataFrame) -> DataFrame:
    """Parse CSV lines of id, title and genres."""
    return _parse_movie_fields(_split_csv(lines))


def parse_box_office(lines: DataFrame) -> DataFrame:
    """Parse CSV lines of daily takings. A good line has six fields, a real date and plain amounts."""
    columns = {
        "entry_id": _get_field(0),
        "show_date": parse_iso_date(_get_field(1)),
        "title": _get_field(2),
        "revenue": parse_digits(_get_field(3)),
        "theaters": parse_digits(_get_field(4)),
        "distributor": _get_field(5),
    }
    revenue_fits = _get_field(3).isNull() | columns["revenue"].isNotNull()
    theaters_fit = _get_field(4).isNull() | columns["theaters"].isNotNull()
    return _select_validated_columns(
        _split_csv(lines),
        columns,
        columns["show_date"].isNotNull() & revenue_fits & theaters_fit,
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("is_good")).drop("is_good", "raw_line")


def filter_malformed_lines(parsed: DataFrame) -> DataFrame:
    """The lines that could not be parsed, with the file and line number to look them up by."""
    return parsed.filter(~col("is_good")).select(*LINE_COLUMNS)


def _split_csv(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != 1).withColumn(
        "fields", csv_fields("raw_line")
    )


def _get_field(position: int) -> Column:
    return empty_to_null(get("fields", position))


def _parse_movie_fields(split: DataFrame) -> DataFrame:
    columns = {
        "movie_id": parse_digits(_get_field(0)),
        "title": _get_field(1),
        "genres": _get_field(2),
    }
    return _select_validated_columns(split, columns, columns["movie_id"].isNotNull())


def _select_validated_columns(
    split: DataFrame, columns: dict[str, Column], values_fit: Column
) -> DataFrame:
    # The generator keeps Catalyst from copying the split into every later filter on its fields.
    once = split.withColumn("fields", explode(array("fields")))
    judged = once.withColumn(
        "is_good", array_size("fields").eqNullSafe(len(columns)) & values_fit
    )
    typed = [
        when(col("is_good"), column).alias(name) for name, column in columns.items()
    ]
    return judged.select(*LINE_COLUMNS, "is_good", *typed)
