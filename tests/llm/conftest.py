"""Shared fixtures for the corpus tests."""

import os

import pyarrow as pa
import pytest

from tests.support import data_dir


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text)`` rows.

    Extra columns reuse the names of columns that the jobs create, to expose name collisions.
    """

    def build(texts):
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        extra_columns = [
            "score",
            "words",
            "start",
            "length",
            "bucket",
            "batch",
            "count",
            "n",
            "kept",
            "n_words",
        ]
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                **dict.fromkeys(extra_columns, pa.string()),
            }
        )
        records = [dict(zip(schema.names, (*row, *extra_columns))) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)

    return build


@pytest.fixture(scope="session")
def corpus_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def word_tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="session")
def byte_tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="session")
def awkward_texts():
    """Synthetic tokenizer edge cases: special tokens, contractions, combining marks, unusual whitespace, long words."""
    return [
        None,
        "",
        " \t\r\n ",
        "It's THEY'RE we'll 'r 've' '''s rock'n'roll 'l",
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
        "e\u0301 e\u0301\u0323 J\u030c \u1112\u1161\u11ab İstanbul ΟΔΟΣ ﬁn \u0958",
        "no\u00a0break\u2003em\u3000wide\x85next\x1cfile\x00nul\u200bzero",
        "3.14, ½ x² ٣ end., word.,! a.b",
        "漢字かな交じり文、句読点。😀👩\u200d👩\u200d👧" * 20,
        "a" * 5000,
        "The quick brown fox, jumping. " * 3000,
    ]
