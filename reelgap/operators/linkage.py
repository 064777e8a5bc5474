"""Fuzzy record linkage of entries to titles by name and optional year, tolerating typos, articles and translations.

Both sides are mapped to blocking keys that similar names share, and the titles under each key are reduced to the best
per year before the join. Cost therefore scales with the total length of the names, however many titles share a name.
Only names still unmatched after that are compared pairwise, and only against names with a nearly identical prefix.

Every title that shares a key is a candidate, regardless of year or type. Each mismatch adds to its penalty, and the
candidate with the lowest penalty is selected. Link confidence comes from a model fitted on all the links.
"""

from contextlib import AbstractContextManager
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    md5,
    overlay,
    pmod,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
    year,
)

from reelgap.functions.names import name_key, remove_char_at
from reelgap.operators.match_weights import (
    MatchModel,
    compute_min_level_distribution,
    fit_match_model,
)
from reelgap.operators.reshape import alias_columns
from reelgap.operators.skew import HotKeys, skew_aware_join
from reelgap.session import setting, run_concurrently
from reelgap.sources.scratch import materialize

# Name kinds and match methods, each ordered from most to least reliable.
NAME_KINDS = ("primary_title", "original_title", "alias")
LINK_METHODS = ("name", "reworded", "spelling")

# Match penalties. A stated year that is off by one or two is penalised by that difference.
REWORDED = 1
MISSPELT = 3
MISSPELT_SHORT = 4
SECOND_TYPO = 3
RE_RELEASE, UNDATED, WRONG_YEAR = 1, 2, 4
NON_MOVIE_PENALTY = 2

# Probability that the stated year is off by 0, 1, 2 or more years, for a true match and for a non-match.
OWN_YEAR = [0.85, 0.1, 0.04, 0.01]
CHANCE_YEAR = [0.03, 0.05, 0.05, 0.87]
# Names are bucketed by how many distinct years their titles span. Maps each bucket's minimum to a typical count.
# The best of many same-name titles often matches the year by chance, so each bucket has its own year levels.
SAME_NAME_YEAR_THRESHOLDS = {1: 1, 2: 3, 5: 8}

# Prior m- and u-probabilities (true and false links) for each level returned by ``_comparison_levels``.
PRIOR_MATCH_MODEL = MatchModel(
    share=0.9,
    chances={
        "spelling": (
            [0.75, 0.12, 0.07, 0.03, 0.02, 0.01],
            [0.1, 0.02, 0.05, 0.18, 0.15, 0.5],
        ),
        "namesakes": ([0.8, 0.1, 0.1], [0.2, 0.4, 0.4]),
        "stated_year": (
            OWN_YEAR * len(SAME_NAME_YEAR_THRESHOLDS),
            [
                prob
                for n_years in SAME_NAME_YEAR_THRESHOLDS.values()
                for prob in compute_min_level_distribution(CHANCE_YEAR, n_years)
            ],
        ),
        "showing": ([0.005, 0.5, 0.495], [0.25, 0.05, 0.7]),
        "title_type": ([0.95, 0.05], [0.6, 0.4]),
        "votes": ([0.2, 0.3, 0.5], [0.5, 0.35, 0.15]),
    },
)

# Below this length, a one-character difference is more likely a different word than a typo.
SHORT_NAME_LENGTH = 8
# Names with two typos are blocked on a prefix of this length, then compared in full.
BLOCK_PREFIX_LENGTH = 12
# Length of the prefix (the head) used to partition name variants.
HEAD_LENGTH = 4
# Approximate maximum number of variants sorted by one task.
VARIANTS_PER_TASK = 3_000_000

# Matches a trailing annotation, either in brackets or after a standalone plus sign or dash.
TRAILING_ANNOTATION_PATTERN = r"\s*[(\[][^()\[\]]*[)\]]\s*\z|\s[-+–]\s[^-+–]*\z"


def prepare_linkage_entries(films: DataFrame, box_office: DataFrame) -> DataFrame:
    """Union the Letterboxd dump films and box office rows into the input schema of ``link_titles``."""
    film_entries = films.select(
        lit("letterboxd").alias("source"),
        col("film_id").alias("entry_key"),
        col("film_name").alias("name"),
        col("release_year").alias("year"),
    )
    box_office_entries = box_office.select(
        lit("box_office").alias("source"),
        concat_ws(":", "file_name", "line_no").alias("entry_key"),
        col("title").alias("name"),
        year("show_date").alias("shown_in"),
    )
    return film_entries.unionByName(box_office_entries, allowMissingColumns=True)


def build_title_name_keys(
    basics: DataFrame, votes: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return each title's distinct name keys with its year, type, votes and the most reliable name kind per key."""
    main_names = basics.select(
        "title_id",
        posexplode(array("primary_title", "original_title")).alias("kind", "name"),
    )
    alias_names = aliases.select(
        "title_id",
        lit(NAME_KINDS.index("alias")).alias("kind"),
        col("title").alias("name"),
    )
    grouped_names = main_names.unionByName(alias_names).groupBy(
        "title_id", name_key("name").alias("key")
    )
    titles = basics.join(votes, "title_id", "left").select(
        "title_id",
        "start_year",
        (col("title_type") == "movie").alias("is_movie"),
        "num_votes",
    )
    return skew_aware_join(
        grouped_names.agg(F.min("kind").alias("kind")), titles, "title_id"
    ).fillna(0, ["num_votes"])


def link_titles(
    entries: DataFrame, name_keys: DataFrame, min_confidence: float = 0.0
) -> DataFrame:
    """Return every entry with its best-matching title, if any, and the match details.

    Each entry has a ``name``, a stated release ``year`` and a screening year ``shown_in``, all nullable.
    ``match_method`` is ``name`` when the name keys are equal, ``reworded`` when they are equal after stripping a
    trailing annotation such as ``(Restored)`` or ``+ Q&A`` or moving the last word to the front, and ``spelling`` when
    they are equal after deleting a character from one or both sides. As a fallback, two typos are allowed.
    Ties on penalty are broken by the more reliable method and name kind, then by most votes; ``ambiguous`` flags such
    ties. ``confidence`` is the estimated probability that the link is a true match. There is no maximum penalty,
    but links below ``min_confidence`` are dropped, leaving their entries unlinked.
    """
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_entries = entries.withColumn(
        "query", md5(to_json(struct("name", "year", "shown_in")))
    )
    sort_key = struct("kind", (-col("num_votes")).alias("obscurity"), "title_id")
    candidates = name_keys.withColumns(
        {"best": sort_key, "lowest": col("title_id"), "highest": col("title_id")}
    )
    index = _select_best_candidates(candidates, "key", "start_year", "is_movie")
    n_years = size(collect_set(struct("start_year")).over(Window.partitionBy("key")))
    index = index.withColumn("best", col("best").withField("n_years", n_years))
    keyed_entries, index = run_concurrently(
        entries.sparkSession, materialize, [keyed_entries, index]
    )

    stripped_name = regexp_replace("name", TRAILING_ANNOTATION_PATTERN, "")
    rotated_name = regexp_replace(
        trim(stripped_name), r"(?s)^(.*\S)\s+(\S+)\z", "$2 $1"
    )
    keys = array_distinct(
        transform(array("name", stripped_name, rotated_name), name_key)
    )
    queries = keyed_entries.select("query", "name", "year", "shown_in").distinct()
    query_keys = queries.select(
        "query", "year", "shown_in", posexplode(keys).alias("wording", "key")
    )
    query_keys = materialize(query_keys.filter(col("key") != ""), "wanted")

    reworded_flag = least("wording", lit(1))
    probes = query_keys.withColumns(
        {"method": reworded_flag, "name_penalty": reworded_flag * REWORDED}
    )
    exact_matches = materialize(_find_best_titles(probes, index, "key"), "links")

    # Skip the fuzzy pass for queries whose exact match beats any possible typo match. Few entries remain,
    # so most title name variants are filtered out in the task that generates them.
    unresolved = query_keys.join(
        exact_matches.filter(col("best.penalty") < MISSPELT), "query", "left_anti"
    )
    typo_penalty = (
        when(length("key") < SHORT_NAME_LENGTH, MISSPELT_SHORT).otherwise(MISSPELT)
        + reworded_flag * REWORDED
    )
    unresolved = unresolved.withColumns(
        {"method": lit(LINK_METHODS.index("spelling")), "name_penalty": typo_penalty}
    )
    unresolved = materialize(unresolved, "unsettled")
    probes = materialize(
        _generate_deletion_blocks(unresolved.repartition(n_partitions, "query")),
        "probes",
    )
    with _allow_copartitioned_joins(entries.sparkSession):
        query_blocks, index_blocks, join_keys = _build_copartitioned_blocks(
            unresolved, index, 1
        )
        matched_blocks = materialize(
            index_blocks.join(query_blocks, join_keys, "left_semi").select(
                "key", "block"
            ),
            "reached",
        )
    fuzzy_candidates = index.join(matched_blocks, "key").drop("key")
    fuzzy_matches = _find_best_titles(
        probes,
        _select_best_candidates(fuzzy_candidates, "block", "start_year", "is_movie"),
        "block",
    )
    matched = materialize(
        _select_best_candidates(exact_matches.unionByName(fuzzy_matches), "query"),
        "links",
    )

    unmatched = unresolved.join(matched, "query", "left_anti").withColumn(
        "name_penalty", col("name_penalty") + SECOND_TYPO
    )
    unmatched = materialize(unmatched, "lost")
    with _allow_copartitioned_joins(entries.sparkSession):
        corrections = materialize(
            _match_within_two_edits(unmatched, index), "corrections"
        )
    corrected = skew_aware_join(unmatched, corrections, "key").withColumn(
        "key", col("known")
    )
    links = materialize(
        matched.unionByName(_find_best_titles(corrected, index, "key")), "links"
    )
    links = links.select("*", "best.evidence.*")
    # Keep the year weights fixed: nothing else distinguishes a different film of the same name from a misdated one.
    confidence = F.round(
        fit_match_model(links, PRIOR_MATCH_MODEL, anchors=["stated_year"]).confidence(),
        4,
    )
    links = links.withColumn("confidence", confidence).filter(
        col("confidence") >= min_confidence
    )

    return skew_aware_join(keyed_entries, links, "query", "left").select(
        *entries.columns,
        "best.title_id",
        get(lit(list(LINK_METHODS)), col("best.method")).alias("match_method"),
        get(lit(list(NAME_KINDS)), col("best.kind")).alias("matched_on"),
        "best.year_shift",
        "best.penalty",
        "confidence",
        (col("lowest.title_id") != col("highest.title_id")).alias("ambiguous"),
    )


def _select_best_candidates(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Return the best candidate per group, plus the min and max title ids used to detect ties."""
    return candidates.groupBy(*group_cols).agg(
        F.min("best").alias("best"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _generate_deletion_blocks(df: DataFrame) -> DataFrame:
    """Emit a ``block`` for the key and each single-character deletion. Digits must match to keep sequels apart."""
    with_digits = df.withColumn("digits", regexp_replace("key", r"\P{N}+", ""))
    variants = with_digits.withColumn(
        "dropped", explode(sequence(lit(0), length("key")))
    )
    variant = remove_char_at("key", "dropped")
    return (
        variants.filter(variant != "")
        .withColumn("block", xxhash64(variant, "digits"))
        .drop("key", "digits", "dropped")
    )


def _allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager:
    """Let Spark skip the shuffle when both sides of a join are partitioned by a subset of the join keys."""
    return setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", lambda: "false"
    )


def _build_copartitioned_blocks(
    query_keys: DataFrame,
    index_keys: DataFrame,
    max_deletions: int,
    prefix_length: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides' keys with a ``block`` per deletion of up to ``max_deletions`` characters, and the join keys.

    Only the first ``prefix_length`` remaining characters are hashed. Equal variants share a head (their first
    ``HEAD_LENGTH`` characters), and a key has far fewer heads than variants. Keys are therefore partitioned by head,
    and the variants are generated after the shuffle, in the task that joins them.
    """
    prefix = (
        left("key", lit(prefix_length + max_deletions)) if prefix_length else col("key")
    )
    # Combinations of positions to delete from the head, in descending order and padded with 0 for unused deletions.
    deletion_patterns = [
        [*reversed(positions), *[0] * (max_deletions - n)]
        for n in range(max_deletions + 1)
        for positions in combinations(range(1, HEAD_LENGTH + n), n)
    ]
    deletions = get(lit(deletion_patterns), "way")
    shortened = prefix
    for i in range(max_deletions):
        shortened = remove_char_at(shortened, deletions[i])

    def add_partition_key(keys: DataFrame) -> DataFrame:
        with_digits = keys.withColumn("digits", regexp_replace("key", r"\P{N}+", ""))
        heads = with_digits.withColumn(
            "way", explode(lit(list(range(len(deletion_patterns)))))
        )
        heads = heads.filter((deletions[0] <= length("key")) & (shortened != ""))
        return heads.withColumn(
            "route", F.hash(left(shortened, lit(HEAD_LENGTH)), "digits")
        )

    def generate_blocks(salted: DataFrame) -> DataFrame:
        variants = salted.repartition(n_tasks, *hot_keys.salted_key).withColumn(
            "rest", shortened
        )
        max_position = length("rest")
        for i in range(max_deletions):
            # Apply unused deletions after the head, from right to left. Position HEAD_LENGTH means no deletion.
            positions = sequence(
                lit(HEAD_LENGTH),
                when(
                    deletions[i] == 0, greatest(max_position, lit(HEAD_LENGTH))
                ).otherwise(HEAD_LENGTH),
            )
            variants = variants.withColumn("place", explode(positions))
            position = col("place")
            variants = variants.withColumn(
                "rest",
                remove_char_at(
                    "rest", when(position > HEAD_LENGTH, position).otherwise(0)
                ),
            )
            max_position = when(deletions[i] == 0, position - 1).otherwise(
                length("rest")
            )
        variant = left("rest", lit(prefix_length)) if prefix_length else col("rest")
        return variants.select(
            "key", *hot_keys.salted_key, xxhash64(variant, "digits").alias("block")
        ).hint("merge")

    spark = index_keys.sparkSession
    query_keys, index_keys = (
        materialize(df.select("key").distinct(), "keys")
        for df in (query_keys, index_keys)
    )
    n_variants = (
        query_keys.union(index_keys)
        .agg(F.sum(length(prefix) ** max_deletions / max_deletions))
        .first()[0]
        or 0
    )
    n_tasks = max(
        int(n_variants // VARIANTS_PER_TASK) + 1, spark.sparkContext.defaultParallelism
    )
    hot_keys = HotKeys(add_partition_key(index_keys), "route")
    return (
        generate_blocks(hot_keys.copy(add_partition_key(query_keys))),
        generate_blocks(hot_keys.deal(add_partition_key(index_keys))),
        ["block", *hot_keys.salted_key],
    )


def _match_within_two_edits(unmatched: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each unmatched ``key`` with the ``known`` index keys within two edits or transpositions of it.

    Paired keys must share at least one character and all digits. Deleting at most two characters from each makes such
    keys, and therefore their prefixes, equal. Blocking on the prefix caps a key of any length at about 100 blocks.
    """
    query_blocks, index_blocks, join_keys = _build_copartitioned_blocks(
        unmatched, index, 2, BLOCK_PREFIX_LENGTH
    )
    pairs = (
        query_blocks.join(index_blocks.withColumnRenamed("key", "known"), join_keys)
        .select("key", "known")
        .distinct()
    )

    def transpositions(col_name: str) -> Column:
        positions = sequence(lit(1), length(col_name) - 1)
        return transform(
            positions,
            lambda pos: overlay(col_name, reverse(substr(col_name, pos, lit(2))), pos),
        )

    matches_with_transposition = (
        arrays_overlap(transpositions("key"), transpositions("known"))
        | exists(
            transpositions("key"), lambda variant: levenshtein(variant, "known", 1) >= 0
        )
        | exists(
            transpositions("known"), lambda variant: levenshtein(variant, "key", 1) >= 0
        )
    )
    # Levenshtein distance counts a transposition as two edits. Spark returns -1 above the threshold.
    distance = levenshtein("key", "known", 4)
    return pairs.filter(
        when(distance < 0, False)
        .when(distance <= 2, True)
        .otherwise(matches_with_transposition)
    )


def _find_best_titles(probes: DataFrame, index: DataFrame, join_key: str) -> DataFrame:
    """Return the best title per query across all its probe keys. The index has at most two rows per key and year."""
    # Resolve two-digit years to the century closest to the title's year.
    year_diff = col("year").cast("bigint") - col("start_year")
    year_diff = when(
        col("year").between(0, 99), pmod(year_diff + 50, lit(100)) - 50
    ).otherwise(year_diff)
    age_at_screening = col("shown_in").cast("bigint") - col("start_year")
    penalty = (
        col("name_penalty")
        + _year_penalty(year_diff, age_at_screening)
        + when(col("is_movie"), 0).otherwise(NON_MOVIE_PENALTY)
    )
    detail_cols = coalesce(year_diff, age_at_screening).alias(
        "year_shift"
    ), _comparison_levels(year_diff, age_at_screening).alias("evidence")
    candidates = (
        skew_aware_join(probes, index, join_key)
        .withColumn("penalty", penalty)
        .select(
            "query",
            struct("penalty", "method", "best.*", *detail_cols).alias("best"),
            struct("penalty", col("lowest").alias("title_id")).alias("lowest"),
            struct(
                (-col("penalty")).alias("fit"), col("highest").alias("title_id")
            ).alias("highest"),
        )
    )
    return _select_best_candidates(candidates, "query")


def _comparison_levels(year_diff: Column, age_at_screening: Column) -> Column:
    """Return a candidate's comparison vector. Each level is the number of thresholds reached, or null if unknown."""
    typo_penalties = (
        MISSPELT,
        MISSPELT_SHORT,
        MISSPELT + SECOND_TYPO,
        MISSPELT_SHORT + SECOND_TYPO,
    )
    # A short name with two typos matches so many titles that a close year is likely by chance.
    is_year_informative = (col("name_penalty") < typo_penalties[-1]) | (
        F.abs(year_diff) > 2
    )
    comparisons = {
        "spelling": (col("name_penalty"), [REWORDED, *typo_penalties]),
        "namesakes": (col("best.n_years"), list(SAME_NAME_YEAR_THRESHOLDS)[1:]),
        "stated_year": (when(is_year_informative, F.abs(year_diff)), [1, 2, 3]),
        "showing": (age_at_screening, [-1, 2]),
        "title_type": (when(col("is_movie"), 0).otherwise(1), [1]),
        "votes": (-col("best.obscurity"), [100, 5000]),
    }
    levels = {
        name: sum((value >= threshold).cast("int") for threshold in thresholds)
        for name, (value, thresholds) in comparisons.items()
    }
    levels["stated_year"] += levels["namesakes"] * len(OWN_YEAR)
    # Name frequency explains coincidental exact matches, but not fuzzy ones.
    levels["namesakes"] = when(col("name_penalty") == 0, levels["namesakes"])
    return struct(*alias_columns(levels))


def _year_penalty(year_diff: Column, age_at_screening: Column) -> Column:
    """Return the penalty for a mismatch in the stated year or the screening year.

    A film is normally screened in its release year or the next, but may be previewed a year early or re-released later.
    """
    return (
        when((age_at_screening < -1) | (F.abs(year_diff) > 2), WRONG_YEAR)
        .when(year_diff.isNotNull(), F.abs(year_diff))
        .when(age_at_screening.between(0, 1), 0)
        .when(age_at_screening.isNotNull(), RE_RELEASE)
        .otherwise(UNDATED)
    )
