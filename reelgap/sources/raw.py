"""Read raw sources from Parquet or from a landing zone of original downloads. Both return the same DataFrames."""

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgap.sources import delimited, feeds, lookup_log, schemas
from reelgap.sources.folders import Folder, escape_glob
from reelgap.sources.lines import read_numbered_lines

LOOKUP_LOG = "tmdb_log"

# File formats of the downloaded tables. The id export has its own format; all unlisted sources are quoted CSV.
TSV_SOURCES = ("imdb_basics", "imdb_ratings", "imdb_akas")
COLON_SEPARATED_SOURCES = ("ml1_users", "ml1_ratings")
ID_EXPORT = "wikidata_ids"
# CSV sources with free text, in which a quoted field may contain a line break.
MULTILINE_SOURCES = ("letterboxd_films", "film_listings")

SOURCE_NAMES = (
    *schemas.TABLES,
    feeds.OLD_MOVIE_LIST,
    feeds.NEW_MOVIE_LIST,
    feeds.BOX_OFFICE,
    LOOKUP_LOG,
)


class MissingSourceError(FileNotFoundError):
    """Raised when a source has no files at its configured path."""


class RawSources(Protocol):
    def table(self, name: str) -> DataFrame:
        """Read one of the sources in ``schemas.TABLES``."""

    def text(self, name: str) -> DataFrame:
        """Read a table source with every column as a string, for type inference."""

    def feed(self, name: str) -> DataFrame:
        """Read the numbered, unparsed lines of a movie list or of the box office feed."""

    def log(self) -> DataFrame:
        """Read the numbered lines of the catalogue lookup log."""

    def has_log(self) -> bool:
        """Return whether a crawl has written a lookup log yet."""


class ParquetSources:
    """A folder with one ``<source>.parquet`` per source; the three feeds share ``landing_lines.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self._scan(name, schemas.TABLES[name])

    def text(self, name: str) -> DataFrame:
        return _cast_to_strings(self.table(name))

    def feed(self, name: str) -> DataFrame:
        return self._scan("landing_lines", schemas.FEED_LINES_SCHEMA).filter(
            col("feed") == name
        )

    def log(self) -> DataFrame:
        return lookup_log.read_archived_log(
            self.spark, f"{self.folder}/{LOOKUP_LOG}.parquet"
        )

    def has_log(self) -> bool:
        return f"{LOOKUP_LOG}.parquet" in Folder(self.spark, self.folder).names()

    def _scan(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


class LandingZone:
    """Downloaded sources, read in place in their original formats.

    ``paths`` maps a source to its file or folder. Any other source defaults to the subfolder of ``folder``
    with the same name. ``multiline`` lists the CSV sources whose fields may contain line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str] | None = None,
        multiline: Collection[str] = MULTILINE_SOURCES,
    ):
        if unknown := set(paths or ()) - set(SOURCE_NAMES):
            raise ValueError(f"Unknown sources: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.folder = folder
        self.paths = {
            name: str((paths or {}).get(name, f"{folder}/{name}"))
            for name in SOURCE_NAMES
        }
        self.multiline = multiline
        self.log_folder = self.paths[LOOKUP_LOG]

    def locate(self, name: str) -> str:
        """Return a source's glob-escaped path. Raises ``MissingSourceError`` if Spark would find no files there."""
        location = Folder(self.spark, self.paths[name])
        if not location.exists():
            raise MissingSourceError(
                f"Source {name} is missing: there is no {location.path}"
            )
        if not location.names():
            raise MissingSourceError(
                f"Source {name} is missing: {location.path} is empty, or hidden by a leading _ or ."
            )
        return escape_glob(location.path)

    def table(self, name: str) -> DataFrame:
        return self._read(name, schemas.TABLES[name])

    def text(self, name: str) -> DataFrame:
        if name not in (*COLON_SEPARATED_SOURCES, ID_EXPORT):
            return self._read(name, None)
        columns = StructType.fromDDL(schemas.TABLES[name]).names
        return self._read(name, ", ".join(f"{column} string" for column in columns))

    def _read(self, name: str, schema: str | None) -> DataFrame:
        path = self.locate(name)
        if name in TSV_SOURCES:
            return delimited.read_unquoted_tsv(self.spark, path, schema)
        if name in COLON_SEPARATED_SOURCES:
            return delimited.read_multichar_dat(self.spark, path, schema)
        if name == ID_EXPORT:
            return delimited.read_rdf_tsv(
                self.spark, path, StructType.fromDDL(schema).names
            )
        return delimited.read_typed_csv(
            self.spark, path, schema, multiline=name in self.multiline
        )

    def feed(self, name: str) -> DataFrame:
        encoding = delimited.LATIN_1 if name == feeds.OLD_MOVIE_LIST else None
        return read_numbered_lines(self.spark, self.locate(name), encoding).withColumn(
            "feed", lit(name)
        )

    def log(self) -> DataFrame:
        return lookup_log.read_response_log(self.spark, self.log_folder)

    def has_log(self) -> bool:
        return lookup_log.has_response_log(self.spark, self.log_folder)


class OverlaySources:
    """A wrapper around base sources that overrides some of them with DataFrames from a newer download."""

    def __init__(self, base_sources: RawSources, downloads: Mapping[str, DataFrame]):
        self._others = base_sources
        self._downloads = downloads

    def table(self, name: str) -> DataFrame:
        if name not in self._downloads:
            return self._others.table(name)
        schema = StructType.fromDDL(schemas.TABLES[name])
        return self._downloads[name].select(
            [col(field.name).cast(field.dataType) for field in schema]
        )

    def text(self, name: str) -> DataFrame:
        return _cast_to_strings(self.table(name))

    def feed(self, name: str) -> DataFrame:
        return (
            self._downloads[name]
            if name in self._downloads
            else self._others.feed(name)
        )

    def log(self) -> DataFrame:
        return (
            self._downloads[LOOKUP_LOG]
            if LOOKUP_LOG in self._downloads
            else self._others.log()
        )

    def has_log(self) -> bool:
        return LOOKUP_LOG in self._downloads or self._others.has_log()


def read_source(sources: RawSources, name: str) -> DataFrame:
    """Read any source in ``SOURCE_NAMES``, whether it is a table, a feed or the lookup log."""
    if name == LOOKUP_LOG:
        return sources.log()
    return sources.table(name) if name in schemas.TABLES else sources.feed(name)


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.select([col(column).cast("string") for column in df.columns])
