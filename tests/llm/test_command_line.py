"""Tests for running individual operators from the command line."""

from collections import Counter

import pytest

from coverbook.llm.__main__ import JOBS, main
from coverbook.llm.token_files import read_token_files
from tests.llm.corpora import to_row_multiset, make_documents_df


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_output_and_token_files_persist_after_run(spark, plain_ids, tmp_path):
    rows = [(1, "One text."), (2, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = str(tmp_path / "out")
    token_dir = str(tmp_path / "tokens")
    main(["token_id_files", str(tmp_path), output_dir, token_dir], spark)
    expected = Counter((doc_id, len(plain_ids(text))) for doc_id, text in rows)
    for stored_df in (
        spark.read.parquet(output_dir),
        read_token_files(spark, token_dir),
    ):
        assert to_row_multiset(stored_df, "doc_id", "n_tokens") == expected
