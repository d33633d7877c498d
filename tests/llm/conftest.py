"""Shared tokenizer and Spark session fixtures."""

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coverbook.llm.queries import TOKENIZER
from coverbook.llm.tokenizing import Encoding, resolve_tokenizer_path

EOS_TOKEN_ID = 7


@pytest.fixture(scope="session")
def encoding(spark) -> Encoding:
    return Encoding.load(spark, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """A reference encoder that passes the full text to `tokenizers` and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))

    def encode(text: str | None, end_id: int = EOS_TOKEN_ID) -> list[int]:
        return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]

    return encode


@pytest.fixture(scope="session")
def finely_sliced(spark) -> SparkSession:
    """A session that limits Arrow batches to two rows, simulating full slices on tiny inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    return session
