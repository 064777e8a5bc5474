"""Score texts for toxicity with a weighted lexicon.

Texts are normalized to undo obfuscation with accents, homoglyphs and digits, and an Aho-Corasick automaton
finds all terms and exception phrases in a single pass. Match weights are summed, divided by the square root
of the text length, and mapped to a probability. Labeled texts are used to fit that mapping and to extend
the built-in English terms and exceptions with corpus-specific vocabulary.
"""

import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    left,
    lit,
    log,
    mode,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from reelgap.llm.text import fold_characters, slice_batch
from reelgap.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

# Common English insults, weighted by confidence that the usage is abusive. A trailing * matches any suffix.
INSULT_WEIGHTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "clown": 0.5,
    "cretin*": 1.0,
    "disgusting": 0.6,
    "dumb": 0.6,
    "fuck*": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.6,
    "kill yourself": 2.0,
    "loser*": 0.8,
    "moron*": 1.0,
    "pathetic": 0.7,
    "scum*": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.7,
}

# Benign phrases that contain one of the terms above.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Maps each Latin letter to the digits, symbols and Cyrillic, Greek or other letters used as substitutes for it.
# A 1 or a capital I can be read as i or l, so both letters normalize to i, in texts as well as terms.
HOMOGLYPHS = {
    "a": "4аАαΑɑ",
    "b": "8ВвΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНнΗ",
    "i": "1lӏіІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Νηո",
    "o": "0оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Smoothing term added to the word count to limit the influence of a single match in a very short text.
LENGTH_PRIOR = 25
STEM_LENGTHS = range(4, 9)
# Shingle size: this many consecutive words shared by two texts are treated as a duplicated passage.
PASSAGE_WORDS = 5
MIN_TOXIC_TEXTS = 2
MIN_RATE_RATIO = 15
HIGH_CONFIDENCE_RATE_RATIO = 100
MIN_BENIGN_USES = 3
MAX_BENIGN_RATE_RATIO = 5


class Lexicon(NamedTuple):
    """Weighted terms, exception phrases, and the logistic coefficients that map a text's ``strength`` to its score."""

    terms: Mapping[str, float] = INSULT_WEIGHTS
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -5.0
    slope: float = 17.0


class RepeatLimits(NamedTuple):
    """Per-text caps on the occurrences counted during training, for each word and for all words matching a term.

    The caps prevent a single repeated line from making a term significant. Scoring counts every match.
    """

    per_word: int = 2
    per_term: int = 4


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lexicon on two thirds of the labels and score every document."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxicity_udf = make_toxicity_scorer(
        fit_lexicon(docs_df, labels_df.filter(~is_held_out()))
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), toxicity_udf("text").alias("found")
    )
    predicted = (col("found.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted.alias("predicted"),
        "found.n_matches",
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic one-third of documents held out from training for evaluation.

    It is null for rows with a null id, which are scored but excluded from both training and evaluation.
    """
    return crc32(col("doc_id").cast("string")) % 3 == 1


def make_toxicity_scorer(
    lexicon: Lexicon = Lexicon(),
) -> Callable[[Column | str], Column]:
    """Build a UDF that maps a full text to ``struct(score, strength, n_matches)``.

    Terms match whole words, with or without accent stripping. If several terms start at the same word, only the
    highest weight counts, and matches inside exception phrases are ignored. Null or empty texts have no matches
    and get the minimum score. Rows are scored independently, including duplicates, and no other column is read.
    Each text must fit in a single task's memory.
    """

    @arrow_udf("struct<score: double, strength: double, n_matches: long>")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        accent_table = _AccentStripTable()
        for texts in batches:
            strength = np.zeros(len(texts))
            n_matches = np.zeros(len(texts), np.int64)
            for idx, text in enumerate(normalize_texts(texts)):
                weights = _match_term_weights(
                    automaton, {text, text.translate(accent_table)}
                )
                n_words = text.count(" ") - 1
                strength[idx] = math.sqrt(
                    math.fsum(weights) / math.sqrt(n_words + LENGTH_PRIOR)
                )
                n_matches[idx] = len(weights)
            score = _sigmoid(lexicon.intercept + lexicon.slope * strength)
            yield pa.StructArray.from_arrays(
                [score, strength, n_matches], ["score", "strength", "n_matches"]
            )

    return toxicity


def normalize_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as lowercase words, separated and padded by single spaces, with homoglyphs replaced.

    Accented letters are NFC-composed and preserved, since accents distinguish words in most languages.
    A word after ``@`` is emitted twice, because the symbol may or may not be a substitute for a leading "a".
    """
    for row_slice in slice_batch(texts):
        cleaned = pa.array(
            [
                text and unicodedata.normalize("NFC", text)
                for text in texts[row_slice].to_pylist()
            ],
            pa.string(),
        )
        # Only treat digits and symbols as letter substitutes when they appear alongside letters.
        cleaned = pc.replace_substring_regex(
            cleaned, r"(^|[\s(])\$?[0-9][0-9.,\s]*([\s)!?]|$)", " "
        )
        cleaned = pc.replace_substring_regex(cleaned, r"\b@([A-Za-z0-9$])", r"a\1")
        cleaned = pc.replace_substring_regex(cleaned, r"\b!([a-z0-9$])", r"i\1")
        cleaned = pc.replace_substring_regex(cleaned, r"@([\pL0-9$]+)", r" a\1 \1")
        code_points, offsets = fold_characters(cleaned, _normalize_character)
        normalized = code_points.tobytes().decode("utf-32-le")
        yield from (normalized[start:end] for start, end in pairwise(offsets))


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me"):
        return ""
    normalized = unicodedata.normalize("NFKC", character)
    character = (
        normalized
        if len(normalized) == 1 and character not in _HOMOGLYPH_TO_LATIN
        else character
    )
    lower = character.lower()[0]
    return (
        _HOMOGLYPH_TO_LATIN.get(character)
        or _HOMOGLYPH_TO_LATIN.get(lower)
        or (lower if character.isalnum() else " ")
    )


class _AccentStripTable(dict):
    """A lazily populated translation table that strips accents from normalized letters."""

    def __missing__(self, code_point: int) -> str:
        letter, *marks = unicodedata.normalize("NFD", chr(code_point))
        is_accented = marks and all(map(unicodedata.combining, marks))
        return self.setdefault(
            code_point, _normalize_character(letter) if is_accented else chr(code_point)
        )


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton that maps each pattern to ``(length, weight)``, with a weight of None for exceptions."""
    entries = [
        *lexicon.terms.items(),
        *((phrase, None) for phrase in lexicon.exceptions),
    ]
    automaton = ahocorasick.Automaton()
    for (term, weight), normalized in zip(
        entries, normalize_texts(pa.array([term for term, _ in entries], pa.string()))
    ):
        pattern = normalized.rstrip() if term.endswith("*") else normalized
        if pattern.strip():
            automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _match_term_weights(
    automaton: ahocorasick.Automaton, variants: Iterable[str]
) -> list[float]:
    """Return the highest weight at each match position outside exceptions. Text variants must be character-aligned."""
    max_weights, excluded_positions = {}, set()
    for end, (length, weight) in (
        chain.from_iterable(map(automaton.iter, variants)) if len(automaton) else ()
    ):
        start = end - length + 1
        if weight is None:
            excluded_positions.update(range(start, end))
        else:
            max_weights[start] = max(weight, max_weights.get(start, 0.0))
    return [
        weight
        for start, weight in max_weights.items()
        if start not in excluded_positions
    ]


def fit_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seed: Lexicon = Lexicon(),
    texts_per_class: int = 8000,
    repeats: RepeatLimits = RepeatLimits(),
) -> Lexicon:
    """Extend ``seed`` with words and stems that are predictive of toxicity, and fit its logistic coefficients.

    Benign words that would be false positives for a learned stem are added as exceptions.
    ``docs_df`` has ``doc_id, text`` and ``labels_df`` has ``doc_id, toxic``. At most ``texts_per_class`` documents
    are sampled per class. Labels other than 0 and 1 are ignored, and labels and texts are deduplicated.
    If either class has no text, ``seed`` is returned unchanged.
    """
    labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .select("doc_id", col("toxic").cast("int"))
        .distinct()
    )
    class_sizes = dict(labels_df.groupBy("toxic").count().collect())
    clean_df, toxic_df = (
        labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(texts_per_class)
        for label in (0, 1)
    )
    sample_df = docs_df.select("doc_id", "text").join(
        broadcast(clean_df.unionByName(toxic_df)), "doc_id"
    )

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(normalize_texts(texts), pa.string())

    sample_df = materialize(
        sample_df.select("toxic", normalize_udf("text").alias("text")).distinct(),
        "toxicity-sample",
    )
    deduped_toxic_df = materialize(
        _deduplicate_passages(sample_df.filter(col("toxic") == 1)), "toxic-originals"
    )
    train_df = deduped_toxic_df.unionByName(
        sample_df.filter(col("toxic") == 0), allowMissingColumns=True
    )
    class_word_counts = dict(
        train_df.groupBy("toxic")
        .agg(F.sum(regexp_count("text", lit(" ")) - 1))
        .collect()
    )
    if not (class_word_counts.get(0) and class_word_counts.get(1)):
        return seed

    learned_terms, benign_words = _learn_terms(
        train_df, class_word_counts[1] / sum(class_word_counts.values()), repeats
    )
    # An exception suppresses every term that starts inside it, so "shut" must not become one while "shut up" is a term.
    phrase_first_words = {term.split()[0] for term in seed.terms if " " in term.strip()}
    exceptions = (
        *seed.exceptions,
        *(word for word in benign_words if word not in phrase_first_words),
    )
    lexicon = seed._replace(
        terms={**seed.terms, **learned_terms}, exceptions=exceptions
    )

    scored = sample_df.select(
        "toxic", make_toxicity_scorer(lexicon)("text")["strength"].alias("strength")
    ).toArrow()
    return _fit_logistic_curve(
        lexicon, scored["strength"].to_numpy(), scored["toxic"].to_numpy(), class_sizes
    )


def _deduplicate_passages(texts_df: DataFrame) -> DataFrame:
    """Keep each shared passage only in the text with the lowest hash, and give near-duplicates one ``group_id``.

    Otherwise a heavily duplicated toxic text would make all of its words look toxic. A text that is mostly duplicated
    is grouped with the source of most of its passages, and contributes only its remaining words.
    """
    texts_df = texts_df.select(
        "toxic",
        xxhash64("text").alias("text_id"),
        regexp_extract_all("text", lit("[^ ]+"), 0).alias("words"),
    )
    positions = transform("words", lambda _, index: index + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(F.slice("words", pos, PASSAGE_WORDS))
    )
    n_passages = greatest(F.size("words") - PASSAGE_WORDS + 1, lit(0))
    passages_df = texts_df.select(
        "text_id", posexplode(F.slice(hashes, 1, n_passages)).alias("index", "passage")
    )

    sources_df = passages_df.groupBy("passage").agg(
        F.min("text_id").alias("source"), F.max("text_id").alias("last")
    )
    shared_df = materialize(
        sources_df.filter(col("source") != col("last")).drop("last"), "shared-passages"
    )
    span = sequence(col("index") + 1, col("index") + PASSAGE_WORDS)
    duplicates_df = (
        passages_df.join(shared_df, "passage")
        .filter(col("text_id") != col("source"))
        .groupBy("text_id")
        .agg(
            mode("source", deterministic=True).alias("source"),
            flatten(collect_list(span)).alias("copied"),
        )
    )

    retained_positions = array_except(positions, coalesce("copied", array()))
    retained_words = transform(retained_positions, lambda pos: element_at("words", pos))
    is_near_duplicate = 2 * F.size("own_words") < F.size("words")
    return (
        texts_df.join(duplicates_df, "text_id", "left")
        .withColumn("own_words", retained_words)
        .select(
            "toxic",
            when(is_near_duplicate, col("source"))
            .otherwise(col("text_id"))
            .alias("group_id"),
            concat_ws(" ", lit(""), "own_words", lit("")).alias("text"),
        )
    )


def _learn_terms(
    train_df: DataFrame, toxic_share: float, repeats: RepeatLimits
) -> tuple[dict[str, float], list[str]]:
    """Return weights for the terms overrepresented in toxic texts, and the benign words those terms match.

    ``toxic_share`` is the fraction of all words that occur in toxic texts.
    """
    word = col("word")
    is_toxic = col("toxic") == 1
    stems = [
        when(F.length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in STEM_LENGTHS
    ]
    candidate_term = explode(array_compact(array(word, *stems))).alias("term")

    # In a sorted array, an occurrence exceeds the cap if the same word appears per_word positions earlier.
    words_df = train_df.withColumn(
        "words", sort_array(array_remove(split("text", " "), ""))
    )
    capped_words = F.filter(
        "words", lambda x, index: ~x.eqNullSafe(get("words", index - repeats.per_word))
    )
    words_df = words_df.select("toxic", "group_id", explode(capped_words).alias("word"))
    # A near-duplicate group counts as one text, so apply the cap to the whole group.
    capped_count = least(count("*"), lit(repeats.per_word)).alias("n")
    toxic_words_df = materialize(
        words_df.filter(is_toxic).groupBy("group_id", "word").agg(capped_count),
        "toxic-uses",
    )
    clean_words_df = (
        words_df.filter(~is_toxic).groupBy("word").agg(count("*").alias("in_clean"))
    )
    word_counts_df = (
        toxic_words_df.groupBy("word")
        .agg(F.sum("n").alias("in_toxic"))
        .join(clean_words_df, "word", "full")
        .fillna(0)
    )
    word_counts_df = materialize(word_counts_df, "word-uses").select(
        "*", candidate_term
    )

    group_terms_df = (
        toxic_words_df.select("*", candidate_term)
        .groupBy("group_id", "term")
        .agg(F.sum("n").alias("count"))
    )
    toxic_terms_df = group_terms_df.groupBy("term").agg(
        count("*").alias("n_texts"),
        F.sum(least("count", lit(repeats.per_term))).alias("in_toxic"),
    )
    clean_terms_df = word_counts_df.groupBy("term").agg(
        F.sum("in_clean").alias("in_clean")
    )
    term_counts_df = toxic_terms_df.filter(col("n_texts") >= MIN_TOXIC_TEXTS).join(
        clean_terms_df, "term"
    )

    a, b = col("in_toxic"), col("in_clean")
    llr = a * log(a / (a + b) / toxic_share) + b * log(
        greatest(b, lit(1)) / (a + b) / (1 - toxic_share)
    )
    term_stats_df = term_counts_df.select(
        "term", _rate_ratio(a, b, toxic_share).alias("ratio"), llr.alias("surprise")
    )
    term_stats_df = materialize(term_stats_df, "toxic-terms")
    # Correct for multiple testing: the log-likelihood ratio must be well above the maximum expected by chance.
    min_llr = math.log(100 * (term_stats_df.count() + 1))
    significant_df = term_stats_df.filter(
        (col("ratio") >= MIN_RATE_RATIO) & (col("surprise") >= min_llr)
    )
    return _compute_term_weights(
        materialize(
            word_counts_df.join(significant_df, "term", "left_semi"), "covered-words"
        ),
        toxic_share,
    )


def _compute_term_weights(
    matches_df: DataFrame, toxic_share: float
) -> tuple[dict[str, float], list[str]]:
    """Compute weights and exceptions from ``term, word, in_toxic, in_clean`` rows, one per term and matched word."""
    a, b = col("in_toxic"), col("in_clean")

    # A benign word that shares a prefix with an insult would dilute the stem's weight and cause false positives.
    benign_df = matches_df.filter(
        (b >= MIN_BENIGN_USES)
        & (_rate_ratio(a, b, toxic_share) < MAX_BENIGN_RATE_RATIO)
    )
    benign_df = benign_df.select("word").distinct()
    predictive_df = matches_df.join(benign_df, "word", "left_anti")

    # A stem must also qualify on the words that no more specific term matches, or "loser" would pull in "lose*".
    specificity_window = Window.partitionBy("word").orderBy(
        col("term").endswith("*"), F.length("term").desc()
    )
    is_most_specific = col("own").cast("int")
    ratios_df = (
        predictive_df.withColumn("own", row_number().over(specificity_window) == 1)
        .groupBy("term")
        .agg(
            _rate_ratio(F.sum(a), F.sum(b), toxic_share).alias("ratio"),
            _rate_ratio(
                F.sum(a * is_most_specific), F.sum(b * is_most_specific), toxic_share
            ).alias("own_ratio"),
        )
    )
    weight = least(log("ratio") / math.log(HIGH_CONFIDENCE_RATE_RATIO), lit(1.0))
    weights = dict(
        ratios_df.filter(least("ratio", "own_ratio") >= MAX_BENIGN_RATE_RATIO)
        .select("term", weight)
        .collect()
    )

    # Only the highest-weighted match per word counts, so a term is redundant if one of its stems weighs at least as much.
    def is_redundant(term: str) -> bool:
        stems = {f"{term[:size]}*" for size in STEM_LENGTHS} - {term}
        return any(weights.get(stem, 0.0) >= weights[term] for stem in stems)

    terms = {term: weights[term] for term in sorted(weights) if not is_redundant(term)}
    return terms, [row.word for row in benign_df.collect()]


def _rate_ratio(toxic_count: Column, clean_count: Column, toxic_share: float) -> Column:
    """Return the smoothed ratio of relative frequency in toxic texts to relative frequency in clean texts."""
    return (toxic_count / toxic_share) / ((clean_count + 0.5) / (1 - toxic_share))


def _fit_logistic_curve(
    lexicon: Lexicon,
    strength: np.ndarray,
    labels: np.ndarray,
    class_sizes: Mapping[int, int],
) -> Lexicon:
    """Fit a logistic regression of label on strength, with a weak L2 penalty toward the current coefficients."""
    # Reweight to correct for stratified sampling, so scores are calibrated to the full labeled set.
    sample_weight = (np.array([class_sizes[0], class_sizes[1]]) / np.bincount(labels))[
        labels
    ]
    sample_weight /= sample_weight.mean()
    design = np.column_stack([np.ones(len(strength)), strength])
    prior = np.array([lexicon.intercept, lexicon.slope])
    l2_penalty = np.array([0.25, 0.02])

    def loss(coef: np.ndarray) -> float:
        logit = design @ coef
        return (
            sample_weight @ (np.logaddexp(0, logit) - labels * logit)
            + l2_penalty @ (coef - prior) ** 2 / 2
        )

    coef = prior
    for _ in range(30):
        probs = _sigmoid(design @ coef)
        gradient = design.T @ (sample_weight * (probs - labels)) + l2_penalty * (
            coef - prior
        )
        newton_step = np.linalg.solve(
            (design.T * sample_weight * probs * (1 - probs)) @ design
            + np.diag(l2_penalty),
            gradient,
        )
        coef = min(
            [coef - newton_step / 2**n_halvings for n_halvings in range(8)], key=loss
        )
    return lexicon._replace(intercept=float(coef[0]), slope=max(float(coef[1]), 0.0))


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
