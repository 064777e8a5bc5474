"""Run one corpus job and write its result as Parquet: ``python -m reelgap.llm JOB INPUT OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelgap.llm import (
    alignment,
    centroids,
    chat,
    decontamination,
    exact_search,
    fixity,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    token_counts,
    toxicity,
)
from reelgap.session import build_session

TABLE_JOBS = {
    "perplexity": language_model.backoff_scores,
    "languages": language_id.identify_languages,
    "toxicity": toxicity.score_toxicity,
    "tokens": token_counts.count_document_tokens,
    "pack": packing.pack_corpus,
    "contamination": decontamination.benchmark_contamination,
    "neighbours": neighbours.embedding_neighbours,
    "duplicates": near_duplicates.near_duplicate_groups,
    "matches": exact_search.top_embedding_matches,
    "clusters": centroids.embedding_clusters,
    "align": alignment.align_corpus,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelgap.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in TABLE_JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        job_parser.add_argument(
            "input", help="folder with the input tables, such as documents.parquet"
        )
    chats_parser = subparsers.add_parser(
        "chats", help="Format chat records of any known layout as training text."
    )
    chats_parser.add_argument("input", help="folder of JSON lines")
    audit_parser = subparsers.add_parser(
        "audit",
        help="List the records in which two replicas of a WARC collection differ.",
    )
    audit_parser.add_argument("input", help="folder of the primary archives")
    audit_parser.add_argument("replica", help="folder of their copies")
    for job in subparsers.choices.values():
        job.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    if args.job == "chats":
        chat.format_chat_files(spark, args.input, args.output)
    elif args.job == "audit":
        fixity.audit_replicas(spark, args.input, args.replica).write.parquet(
            args.output
        )
    else:
        TABLE_JOBS[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
