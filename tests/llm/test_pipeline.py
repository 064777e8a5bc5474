"""End-to-end tests for the corpus pipeline, using synthetic documents with cases targeting each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from reelgap.llm.__main__ import main
from tests.support import assert_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = pa.schema(
    {
        "score": pa.string(),
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
WORDS_BY_LANGUAGE = {
    "en": "the of and with house water through morning which thought would light".split(),
    "de": "der und nicht schön zwischen mädchen straße über können gemütlich auch zeitung".split(),
}


def write_tables(directory, documents, labels, benchmark):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(0)

    def generate_text(language="en", n_words=120):
        return " ".join(rng.choices(WORDS_BY_LANGUAGE[language], k=n_words))

    benchmark_text = generate_text(n_words=14)
    rows = [
        (doc_id, generate_text(language), language)
        for doc_id, language in enumerate(["en", "de"] * 15)
    ]
    rows += [(30, generate_text(n_words=30_000), None), rows[4]]
    rows += [(40, None, "en"), (41, "", "en"), (42, "12 345 !!!", None)]
    rows += [(50, f"{generate_text(n_words=20)} you 1d10t, you m0r0n, you scum", "en")]
    rows += [(60, rows[0][1], "en"), (61, f"{rows[1][1]} auch", "de")]
    rows += [
        (70, f"{generate_text()} {benchmark_text.upper()}! {generate_text()}", "en")
    ]
    write_tables(
        tmp_path,
        [("extra", *row) for row in rows],
        [(0, 0), (1, None)],
        [(1, benchmark_text), (2, None)],
    )

    manifest_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected = [("extra", *row) for row in rows]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 42}, {50}, {60, 61}, {70}]
    ):
        expected = [row for row in expected if row[1] not in removed_ids]
        output_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert output_df.columns == DOCUMENTS_SCHEMA.names and set(
            collect_sorted_rows(output_df)
        ) == set(expected)
    assert sorted(
        row.doc_id for row in manifest_df.collect() if row.start == 0
    ) == list(range(31))


def test_drops_only_contaminated_rows_regardless_of_id(spark, table, tmp_path):
    write_tables(tmp_path, [], [], [(1, "secret answer")])
    clean_rows = [("x", None, "harmless"), ("x", 1, "harmless"), ("x", 2, None)]
    contaminated_rows = [("x", None, "the secret answer"), ("x", 1, "Secret answer!")]
    docs_df = table(
        "text_hash string, doc_id long, text string", *clean_rows, *contaminated_rows
    )
    assert_rows(
        corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path)), clean_rows
    )


def test_deduplication_keeps_distinct_texts_with_the_same_id(spark, table, tmp_path):
    docs_df = table(
        "doc_id long, text string",
        (1, "one text"),
        (1, "one text"),
        (1, "another"),
        (2, "another"),
    )
    assert_rows(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, str(tmp_path)),
        [(1, "one text"), (1, "another")],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_input(spark, tmp_path, stage):
    write_tables(tmp_path, [], [], [])
    assert (
        stage(
            spark,
            spark.read.parquet(str(tmp_path / "documents.parquet")),
            str(tmp_path),
        ).collect()
        == []
    )


def test_unlabelled_corpus_raises_instead_of_dropping_all_rows(spark, table, tmp_path):
    docs_df = table("doc_id long, text string, lang string", (1, "the house", None))
    with pytest.raises(ValueError, match="No language can be learned"):
        corpus_pipeline.keep_identified_languages(spark, docs_df, str(tmp_path))


def test_downstream_stages_preserve_null_and_empty_texts_and_conflicting_columns(
    spark, documents, tmp_path
):
    write_tables(tmp_path, [], [], [])
    docs_df = documents([None, "", None, "", "the house"])
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        assert_rows(stage(spark, docs_df, str(tmp_path)), collect_sorted_rows(docs_df))
    assert_rows(
        corpus_pipeline.pack(spark, docs_df, str(tmp_path)).select("doc_id", "length"),
        enumerate([1, 1, 1, 1, 3]),
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_stage(name, condition):
        return name, lambda spark, docs_df, input_dir: calls.append(
            name
        ) or docs_df.filter(condition)

    write_tables(tmp_path, [("x", 1, "a", "en"), ("x", 2, "b", "en")], [], [])
    first_stage = make_stage("first", col("doc_id") > 1)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", raise_error("text").isNull())],
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", lit(True))]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
    ) == [(2,)]
    assert calls == ["first", "second", "second"]


def test_cli_runs_single_job(spark, tmp_path):
    write_tables(
        tmp_path, [("extra", 1, "the house", "en"), ("extra", 2, None, "en")], [], []
    )
    main(["tokens", str(tmp_path), str(tmp_path / "out")], spark)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, 9, 2, False),
        (2, 0, 0, False),
    ]
