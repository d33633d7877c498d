"""Tests for chunked tokenization, Simple-8b encoding and token file round trips."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverbook.llm import queries, simple8b
from coverbook.llm.documents import read_documents
from coverbook.llm.token_files import read_token_files, write_token_files
from coverbook.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

_FRAGMENTS = [
    *"  \n\n\t\r.,'aZé1漢\x1c\x00\x85\xa0   　",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map("".join), max_size=6
)
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    encoder = Encoder(tokenizer_json, memory_bytes=2000)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(TEXTS)
    @settings(deadline=None, max_examples=400)
    def check(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:])[:-1]] == expected

    check()


@given(RUNS, st.integers(0, 5))
@settings(deadline=None)
def test_simple8b_round_trips_full_array_and_single_block(runs, block):
    rng = np.random.default_rng(0)
    parts = [rng.integers(2**bits, size=count, dtype=np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    packed = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(packed), values)
    if block + 1 < len(packed.offsets):
        expected = values[block * simple8b.BLOCK_VALUES :][: simple8b.BLOCK_VALUES]
        assert np.array_equal(simple8b.decode(packed, block, block + 1), expected)


def test_each_selector_fills_one_word():
    for selector, (count, bits) in enumerate(
        zip(simple8b.COUNTS, simple8b.BITS.tolist())
    ):
        words = simple8b.encode(np.full(count, 2**bits - 1, np.uint64)).words
        assert words.tolist() == [selector << 60 | 2 ** int(count * bits) - 1]


def test_wide_values_are_escaped_to_raw_words():
    packed = simple8b.encode(np.array([5, 2**60, 1, 2, 2**64 - 1], np.uint64))
    assert packed.words.tolist() == [
        15 << 60 | 5,
        1,
        14 << 60 | 2 << 30 | 1,
        2,
        2**60,
        2**64 - 1,
    ]
    assert packed.offsets.tolist() == [0, 4]


def test_edge_cases_round_trip_in_order_across_part_files(
    spark, encoding, plain_ids, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows() + [
        (n * 37 % 101, generate_text(n, 3 * n)) for n in range(100)
    ]
    docs = with_clashing_columns(make_documents_df(session, rows))
    write_token_files(docs, str(tmp_path), encoding, segment_tokens=2500)
    assert len(list((tmp_path / "segments").glob("part-*"))) > 1

    stored = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    )
    assert actual == Counter((row[0], *plain_ids(row[1])) for row in rows)
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))

    start = stored[50].start - 1
    stop = stored[70].start
    range_df = read_token_files(session, str(tmp_path), start, stop)
    assert range_df.orderBy("start").collect() == stored[50:70]


def test_query_checksums_match_reference_tokenizer(spark, sample_data, plain_ids):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    start = 0
    for row in read_documents(spark, data_dir).orderBy("doc_id").collect():
        ids = np.array(plain_ids(row.text, end_id=2), "<u4")
        expected.append((row.doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_id_files(spark, data_dir).collect()))
        == expected
    )
