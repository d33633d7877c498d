"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.llm.quality import COMMON_WORDS

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for intermediate and output columns, plus some edge cases.
CLASHING_NAMES = (
    "row text_hash kept shard slot fingerprint repeat words hashes common n_tokens probability "
    "sampled value0 topic draw length offset start label toxic score span bucket variant seniority "
    "count part one_stays _other_doc_id _id _place a.b"
).split()

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "pé",
    "ñu",
    "sch",
    "vo",
    "dri",
    "an",
    "ße",
)
_VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]


def generate_text(
    seed: int, num_words: int, lang: str = "en", common: list[str] | None = None
) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    common = common or COMMON_WORDS[lang].split()
    zipf_weights = [1 / rank for rank in range(1, len(common) + 1)]
    words = [
        (
            rng.choices(common, zipf_weights)[0]
            if rng.random() < 0.33
            else rng.choice(_VOCABULARY)
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from tuples of ID, text, and optional language and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in `CLASHING_NAMES`."""
    return docs.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in each column, empty and long texts, and duplicate IDs or rows."""
    duplicate_row = (first_id + 5, generate_text(905, 80), "en", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "en", "web"),
        (first_id + 2, " \t\n\x0b\x0c\r ", "de", None),
        (first_id + 3, "One", None, "web"),
        (first_id + 4, "Ünï côdé 漢字 \U0001f600\x00 ẞ end.\r\n" * 9, "zh", "web"),
        duplicate_row,
        duplicate_row,
        duplicate_row,
        (first_id + 6, generate_text(906, 70), "en", "web"),
        (first_id + 6, generate_text(907, 90), "en", "books"),
        (None, generate_text(908, 60), "en", "web"),
        (None, generate_text(909, 65), "en", "web"),
        (None, generate_text(905, 80), "en", "web"),
        (-first_id, generate_text(910, 12_000), "en", "books"),
    ]


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def make_repeated_passage_rows() -> list[tuple]:
    """Build shuffled rows with passages shared by 2, 3 and 30 documents, plus a duplicated row."""
    passages = [
        generate_text(700 + size, 60) for size in (2, 3, 30) for _ in range(size)
    ]
    rows = [
        (n, f"{generate_text(n, 20)} {passage}") for n, passage in enumerate(passages)
    ]
    rows += [(99, generate_text(799, 60))] * 6
    random.Random(0).shuffle(rows)
    return rows


def make_duplicate_slice_batches(num_batches: int) -> list[pa.RecordBatch]:
    """Build single-row Arrow batches with identical text, each sorting before the previous one."""
    text = generate_text(800, 100).encode()
    return [
        pa.record_batch({"seniority": [-index], "variant": [0], "text": [text]})
        for index in range(num_batches)
    ]
