"""Test Kneser-Ney models against the reference formula and the classifier on held-out data."""

import math
import random
import re
import shutil
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from coverbook.llm import queries
from coverbook.llm.kneser_ney import DISCOUNT, fit_backoff_models, iter_token_chunks
from coverbook.llm.toxicity import (
    _get_labelled_sizes,
    _sample_training_data,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    to_row_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Fictional insults used as toxic tokens in these tests.
INSULTS = ("grobnik", "zurfle", "blarghead")
UNSEEN_TOKEN = "new"


def make_training_examples() -> list[tuple[bytes, int]]:
    rng = random.Random(1)
    vocabularies = (["a", "b", "c", "d"], ["a", "b", "x", "y"])
    return [
        (" ".join(rng.choices(vocabularies[n % 2], k=n % 7)).encode(), n % 2)
        for n in range(60)
    ]


def compute_smoothed_probability(
    counts: Counter, token: str, backoff_prob: float
) -> float:
    smoothed_count = (
        max(counts[token] - DISCOUNT, 0) + DISCOUNT * len(counts) * backoff_prob
    )
    return smoothed_count / counts.total() if counts else backoff_prob


def count_bigrams(examples: list[tuple[bytes, int]], *labels: int) -> Counter:
    texts = [text.decode().split() for text, label in examples if label in labels]
    return Counter(pair for words in texts for pair in pairwise(["", *words, ""]))


def compute_continuation_probability(
    examples: list[tuple[bytes, int]], token: str
) -> float:
    continuations = Counter(second for _, second in count_bigrams(examples, 0, 1))
    return compute_smoothed_probability(
        continuations, token, 1 / (len(continuations) + 1)
    )


def make_labelled_corpus(spark, num_docs: int):
    insults = {n: f" {INSULTS[n % 3]}{'s' * (n % 2)}" for n in range(0, num_docs, 5)}
    rows = [(n, generate_text(n, 60) + 2 * insults.get(n, "")) for n in range(num_docs)]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(num_docs)], "doc_id long, toxic int"
    )
    return make_documents_df(spark, rows), labels


def test_unpruned_models_match_interpolated_kneser_ney(spark):
    examples = make_training_examples()
    models = fit_backoff_models(
        spark.createDataFrame(examples, "text binary, label int"), min_evidence=0
    )
    for label, model in enumerate(models):
        class_bigrams = count_bigrams(examples, label)
        for previous, token in count_bigrams(examples, 0, 1):
            shared_prob = compute_continuation_probability(examples, token)
            unigram_prob = compute_smoothed_probability(
                Counter(second for _, second in class_bigrams), token, shared_prob
            )
            successor_counts = Counter(
                {
                    second: n
                    for (first, second), n in class_bigrams.items()
                    if first == previous
                }
            )
            actual = shared_prob * math.exp(model.log_likelihood([previous, token]))
            assert actual == pytest.approx(
                compute_smoothed_probability(successor_counts, token, unigram_prob)
            )


def test_pruned_model_probabilities_sum_to_one(spark):
    examples = make_training_examples()
    non_toxic, toxic = fit_backoff_models(
        spark.createDataFrame(examples, "text binary, label int"), 6
    )
    assert set(toxic.unigrams) == {"c", "d", "x", "y"}
    assert 0 < len(toxic.bigrams) < len(count_bigrams(examples, 0, 1))
    shared_probs = {
        token: compute_continuation_probability(examples, token)
        for token in ["", *"abcdxy", UNSEEN_TOKEN]
    }
    for model in (non_toxic, toxic):
        for previous in shared_probs:
            ratios = {
                token: math.exp(model.log_likelihood([previous, token]))
                for token in shared_probs
            }
            assert sum(
                shared_probs[token] * ratio for token, ratio in ratios.items()
            ) == pytest.approx(1)
    tokens = ["", *"axyxcdb", UNSEEN_TOKEN, ""]
    log_ratio = toxic.log_likelihood(tokens) - non_toxic.log_likelihood(tokens)
    assert toxic.over(non_toxic).log_likelihood(tokens) == pytest.approx(log_ratio)


def test_chunking_long_text_preserves_bigram_counts():
    bigrams = Counter(
        pair
        for chunk in iter_token_chunks(b"Ab, cdefghi " * 200_000)
        for pair in pairwise(chunk)
    )
    inner_bigrams = {
        ("ab", "cdefg"): 200_000,
        ("cdefg", "hi"): 200_000,
        ("hi", "ab"): 199_999,
    }
    assert bigrams == {("", "ab"): 1, **inner_bigrams, ("hi", ""): 1}


def test_model_fit_on_bounded_sample_scores_unseen_and_edge_case_rows(strained):
    docs, labels = make_labelled_corpus(strained, 600)
    edge_case_labels = strained.createDataFrame(
        [(None, 1), (1, None), (0, 0), (9999, 1)], labels.schema
    )
    model = fit_toxicity(
        with_clashing_columns(docs), labels.union(edge_case_labels), sample_bytes=40_000
    )

    toxic_rows = [
        (1, f"{generate_text(701, 40)} GROBNIKISH, zurfle!"),
        (2, generate_text(702, 9000) + " zurfle" * 600),
    ]
    rows = make_edge_case_rows() + toxic_rows
    scored_df = score_toxicity(
        with_clashing_columns(make_documents_df(strained, rows)), model
    )
    assert scored_df.filter("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()
    assert to_row_multiset(scored_df.selectExpr("doc_id", "score >= 0.3")) == Counter(
        (row[0], row in toxic_rows) for row in rows
    )


def test_non_broadcast_label_join_does_not_shuffle_text(strained, capsys):
    _get_labelled_sizes(*make_labelled_corpus(strained, 10)).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hash", capsys.readouterr().out
    )
    assert any("text_hash#" in columns for columns in shuffle_inputs)
    assert not any("text#" in columns for columns in shuffle_inputs)


def test_sample_is_bounded_and_deduplicates_texts_keeping_max_label(spark):
    rows = [(n, generate_text(n, 60)) for n in range(600)] + [
        (n, "again") for n in range(600, 700)
    ] * 2
    label_rows = [(n, int(n == 650)) for n in range(700)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    examples, rates = _sample_training_data(
        make_documents_df(spark, rows), labels, 40_000
    )
    sampled = to_row_multiset(examples.selectExpr("string(text)", "label"))
    assert rates[0] < rates[1] == 1
    assert (
        set(sampled.values()) == {1}
        and ("again", 1) in sampled
        and ("again", 0) not in sampled
    )
    assert 20_000 < sum(len(text.encode()) for text, _ in sampled) < 45_000


@pytest.mark.parametrize(
    ("condition", "score"), [("false", 1 / 2), ("toxic = 0", 1 / 10)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, condition, score):
    docs, labels = make_labelled_corpus(spark, 10)
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(condition)))
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 10)


def test_query_is_accurate_on_held_out_labels(spark, sample_data):
    folder = sample_data / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(folder)).filter("held_out")
    labels = spark.read.parquet(str(folder / "labels.parquet"))
    confusion_matrix = to_row_multiset(
        scored_df.join(labels, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    folder = sample_data / "sf0.001"
    shutil.copy(folder / "documents.parquet", tmp_path)
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels = spark.read.parquet(str(folder / "labels.parquet")).withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        dict(
            queries.toxicity_scores(spark, str(path))
            .select("doc_id", "score")
            .collect()
        )
        for path in (folder, tmp_path)
    ]
    assert scores[0] == pytest.approx(scores[1])
