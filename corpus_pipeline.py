"""Build a packing manifest from raw documents: filter by language and toxicity, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last return a subset of ``docs`` with every column unchanged, including extras.
The first stage drops texts that are null or contain no letters. Every stage accepts an empty table.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

import argparse
import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reelgap.llm import language_id, toxicity
from reelgap.llm.batches import use_small_batches
from reelgap.llm.decontamination import find_contamination
from reelgap.llm.near_duplicates import MAX_BROADCAST_IDS, group_near_duplicates
from reelgap.llm.packing import build_packing_manifest
from reelgap.session import build_session
from reelgap.sources.folders import Folder
from reelgap.sources.scratch import materialize, new_scratch_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a probability of at least ``MIN_LANGUAGE_SCORE``.

    Texts that are null or contain no letters are dropped. Raises ``ValueError`` if other texts exist but there is
    no training data, since every document would be dropped.
    """
    use_small_batches(spark)
    classifier = language_id.train_classifier(docs.filter(~language_id.is_held_out()))
    if (
        not classifier.languages
        and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language can be learned: give some of the documents a lang"
        )
    prediction = language_id.make_language_predictor(spark, classifier)("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a lexicon to the labels and drop the documents it scores as toxic. Null and empty texts are kept."""
    use_small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    lexicon = toxicity.fit_lexicon(docs, labels.filter(~toxicity.is_held_out()))
    return docs.filter(
        toxicity.make_toxicity_scorer(lexicon)("text")["score"]
        < toxicity.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates (80% similarity on five-word shingles).

    Rows with the same id and text are deduplicated. Rows with a null id, or a null or empty text, are all kept.
    """
    use_small_batches(spark)
    id_stats = (
        group_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), F.min("kept").alias("kept"))
    )
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("n") > 1)).drop("n"), "duplicates"
    )
    if duplicate_ids.count() <= MAX_BROADCAST_IDS:
        duplicate_ids = broadcast(duplicate_ids)
    deduped = docs.join(
        duplicate_ids.filter(col("kept")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped)
        .select(docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Each row is checked on its own text, even if its id is null or duplicated.
    """
    use_small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated = (
        find_contamination(docs, benchmark)
        .filter(col("n_hit") > 0)
        .select("doc_id", "text_hash")
    )
    contaminated = materialize(contaminated.distinct(), "contaminated")
    join_cond = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        xxhash64("text") == contaminated["text_hash"]
    )
    if contaminated.count() <= MAX_BROADCAST_IDS:
        contaminated = broadcast(contaminated)
    return docs.join(contaminated, join_cond, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per document segment. A null or empty text is one token."""
    use_small_batches(spark)
    return build_packing_manifest(
        docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, write each stage's output as Parquet, and return the final output.

    Outputs go to new directories under ``output_dir``, or by default to session-scoped scratch space.
    Rerunning with the same ``output_dir`` resumes the pipeline: completed stages are skipped, and an incomplete
    stage is retried in a new numbered directory. Use a different ``output_dir`` for different inputs.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        attempt_dirs = (
            Folder(spark, f"{output_dir}/{name}" + (f"-{n}" if n > 1 else ""))
            for n in count(1)
        )
        stage_dir = next(
            folder
            for folder in attempt_dirs
            if (folder / "_SUCCESS").exists() or not folder.exists()
        )
        if not stage_dir.exists():
            stage(spark, docs, sf_dir).write.parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "input_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
