"""Quality filters that check whether a document resembles typical prose in its language.

In addition to the base rules (minimum length, maximum repetition), two histograms per document are
compared with per-language references by Jensen-Shannon distance: one over character classes and one
over the language's most common words. The references are computed from a corpus, by default the one
being evaluated. They are medians over distinct texts, making them robust to junk and duplicates.

Only built-in expressions are used. Texts are scanned once and never shuffled. Languages without a
predefined list of common words need one extra scan to compute it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    explode_outer,
    flatten,
    get,
    isnull,
    least,
    length,
    lit,
    log2,
    median,
    pmod,
    regexp_replace,
    rint,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from coverbook.llm.documents import (
    IDENTITY_COLUMNS,
    WORD_PATTERN,
    identity,
    filter_kept_documents,
    text,
    words,
)
from coverbook.operators.joins import broadcast_if_small, lookup
from coverbook.operators.picking import top_n_per_key
from coverbook.runtime import materialize

WINDOW_WORDS = 8

# Character classes. Whitespace and all unlisted characters form two additional classes.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
SYMBOLS = r"#*$%\&|<>"
RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?", SYMBOLS)

# The most frequent words in English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by",
    "de": "der die und in den von zu das mit sich des auf für ist im dem",
    "fr": "de la le et les des en un du une que est pour qui dans par",
    "es": "de la que el en y los se del las un por con no una su",
}
WORD_BINS = 16

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Texts are split into folds by hash. A word must be frequent in every fold to count as common.
_NUM_FOLDS = 4


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Histograms with fewer than ``min_count`` items are skipped. To allow for sampling noise in a
    histogram of n items, the squared distance may exceed ``distance ** 2`` by ``slack / n``.
    """

    distance: float
    slack: float
    min_count: int


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the two histogram comparisons."""

    min_words: int = 20
    max_repeated_percent: int = 30
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.17, slack=20.0, min_count=100
    )
    vocabulary: DistanceThreshold = DistanceThreshold(
        distance=0.21, slack=3.5, min_count=50
    )
    min_reference_texts: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each row and flag the rows that pass the rules.

    Returns ``doc_id``, the `BASE_COLUMNS`, ``base_failed``, ``kept`` and the two distances.
    ``word_chars`` counts code points in words, ``n_symbols`` counts `SYMBOLS`, ``n_dup_lines``
    counts lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by repeated windows of `WINDOW_WORDS` words. ``char_distance`` and
    ``word_distance`` range from 0 to 1. A distance is null, and its check is skipped, if the text
    is too short or if its ``lang`` is null or has too few texts in the ``reference`` corpus.

    Null and empty texts have no words and fail the base rules. Texts are never truncated. Results
    depend only on a row's text and language, so ids may be null or duplicated. Values exactly at a
    threshold pass. Other columns are ignored; empty input produces empty output.
    """
    return _apply_quality_rules(docs, rules, reference).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    reference: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving duplicates and all input columns."""
    return filter_kept_documents(
        docs, _apply_quality_rules(docs, rules, reference), also=["lang"]
    )


def js_distance(left: Column, right: Column) -> Column:
    """Compute the base-2 Jensen-Shannon distance between two non-empty histograms."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, reference: DataFrame | None
) -> DataFrame:
    common_words = broadcast_if_small(
        _get_common_words(docs if reference is None else reference)
    )
    profiles = materialize(_profile_documents(docs, common_words, rules))
    reference_profiles = (
        profiles
        if reference is None
        else materialize(_profile_documents(reference, common_words, rules))
    )
    joined_df = lookup(
        profiles,
        broadcast_if_small(
            materialize(_compute_median_histograms(reference_profiles, rules))
        ),
        "lang",
    )

    passes_rules = ~col("base_failed")
    distances = {}
    for kind, threshold in (("char", rules.characters), ("word", rules.vocabulary)):
        counts = col(f"{kind}_counts")
        col_name = f"{kind}_distance"
        distance = js_distance(counts, col(f"typical_{kind}_shares"))
        distances[col_name] = when(
            _array_sum(counts) >= max(1, threshold.min_count), distance
        )
        max_distance = sqrt(
            threshold.distance**2 + try_divide(lit(threshold.slack), _array_sum(counts))
        )
        passes_rules &= isnull(col_name) | (col(col_name) <= max_distance)
    return joined_df.withColumns(distances).select(
        *IDENTITY_COLUMNS,
        *BASE_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        *distances,
    )


def _get_common_words(docs: DataFrame) -> DataFrame:
    """Return space-separated ``common`` words per ``lang``, computing them if not predefined."""
    entries = [lit(value) for entry in COMMON_WORDS.items() for value in entry]
    predefined_df = docs.sparkSession.range(0, 1, 1, 1).select(
        explode(create_map(*entries))
    )
    predefined_df = predefined_df.toDF("lang", "common")
    other_lang_docs = docs.filter(~_language().isin(*COMMON_WORDS))
    return (
        predefined_df
        if other_lang_docs.isEmpty()
        else predefined_df.union(
            materialize(_top_words_by_doc_frequency(other_lang_docs))
        )
    )


def _top_words_by_doc_frequency(docs: DataFrame) -> DataFrame:
    """Return the words with the highest document frequency for each language.

    Words are ranked by their minimum document frequency across folds. Duplicates of a text all hash
    to the same fold, so they cannot make its words count as common.
    """
    doc_words = docs.select(
        _language(),
        pmod(xxhash64(text()), lit(_NUM_FOLDS)).alias("part"),
        array_distinct(words()).alias("words"),
    )
    min_fold_count = least(
        *[count_if(col("part") == fold) for fold in range(_NUM_FOLDS)]
    )
    doc_frequencies = (
        doc_words.select("lang", "part", explode_outer("words").alias("word"))
        .filter("word IS NOT NULL")
        .groupBy("lang", "word")
        .agg(min_fold_count.alias("rarest"), count("*").alias("texts"))
    )
    order_by = [desc("rarest"), desc("texts"), "word"]
    common_words = array_join(sort_array(collect_list("word")), " ").alias("common")
    return (
        top_n_per_key(doc_frequencies, ["lang"], order_by, WORD_BINS, "rank")
        .groupBy("lang")
        .agg(common_words)
    )


def _profile_documents(
    docs: DataFrame, common_words: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and the character and word histograms for each row."""
    # Strip the ASCII range first: it is much faster than Unicode categories and covers most Latin text.
    stripped_text = regexp_replace("text", "[a-z ]+", "")
    tokenized_df = (
        lookup(
            docs.select(*identity("lang"), _language(), text()), common_words, "lang"
        )
        .withColumn("words", words())
        .withColumns(
            {
                "hashes": transform("words", lambda word: xxhash64(word)),
                "lines": F.filter(
                    split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
                "rarer": regexp_replace(stripped_text, rf"[{PLAIN_LETTERS}\s]+", ""),
                "common": transform(split("common", " "), lambda word: xxhash64(word)),
                "word_chars": length(array_join("words", "")).cast("long"),
            }
        )
    )
    profiles = tokenized_df.select(
        *IDENTITY_COLUMNS,
        "lang",
        size("words").cast("long").alias("n_words"),
        "word_chars",
        _count_matching_chars(SYMBOLS).cast("long").alias("n_symbols"),
        _count_duplicates(col("lines")).cast("long").alias("n_dup_lines"),
        _count_repeated_words().alias("n_repeat_words"),
        _character_counts().alias("char_counts"),
        _word_counts().alias("word_counts"),
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    return profiles.withColumn("base_failed", too_short | too_repetitive)


def _character_counts() -> Column:
    whitespace_count = length("text") - col("word_chars")
    letter_count = col("word_chars") - length("rarer")
    return _append_remainder(
        [whitespace_count, letter_count, *map(_count_matching_chars, RARER_CLASSES)],
        length("text"),
    )


def _count_matching_chars(characters: str) -> Column:
    return length(regexp_replace("rarer", f"[^{characters}]+", ""))


def _word_counts() -> Column:
    def build_histogram(matches: Column) -> Column:
        without_each_word = [
            array_remove(matches, get("common", i)) for i in range(WORD_BINS)
        ]
        bin_counts = [
            size(matches) - size(coalesce(remaining, matches))
            for remaining in without_each_word
        ]
        return _append_remainder(bin_counts, size("hashes"))

    return _let(
        F.filter("hashes", lambda word_hash: array_contains("common", word_hash)),
        build_histogram,
    )


def _count_repeated_words() -> Column:
    """Count words in repeated windows. A hash check rules out most texts before exact matching."""
    num_windows = size("words") - WINDOW_WORDS + 1

    def count_exact_repeats(window_hashes: Column) -> Column:
        shifted_words = [
            F.slice("words", offset + 1, num_windows) for offset in range(WINDOW_WORDS)
        ]
        windows = arrays_zip(
            window_hashes,
            arrays_zip(*shifted_words).alias("window"),
            sequence(lit(1), num_windows).alias("start"),
        )
        starts = _let(sort_array(windows), _find_duplicate_window_starts)
        return when(
            _count_duplicates(window_hashes) > 0, _let(starts, _count_covered_words)
        )

    hashes = col("hashes")
    for step in range(WINDOW_WORDS.bit_length() - 1):
        hashes = _combine_window_hashes(hashes, 1 << step)
    return zeroifnull(
        when(
            num_windows > 1, _let(F.slice(hashes, 1, num_windows), count_exact_repeats)
        )
    ).cast("long")


def _combine_window_hashes(hashes: Column, width: int) -> Column:
    """Combine the hashes of ``width``-word windows into hashes of windows twice as wide."""

    def combine(left: Column, right: Column) -> Column:
        return left.bitwiseXOR(shiftrightunsigned(right, width))

    return _let(hashes, lambda arr: zip_with(arr, _skip_first(arr, width), combine))


def _find_duplicate_window_starts(windows: Column) -> Column:
    def get_starts_if_duplicate(current: Column, following: Column) -> Column:
        is_duplicate = current["window"] == following["window"]
        return when(is_duplicate, array(current["start"], following["start"]))

    start_pairs = zip_with(windows, _skip_first(windows, 1), get_starts_if_duplicate)
    return sort_array(flatten(array_compact(start_pairs)))


def _count_covered_words(starts: Column) -> Column:
    width = lit(WINDOW_WORDS)
    return _array_sum(
        zip_with(
            starts,
            _skip_first(starts, 1),
            lambda start, next_start: least(next_start - start, width),
        )
    )


def _compute_median_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the median share of each bin of both histograms, per ``lang`` with enough texts.

    Shares are rounded first so that the exact median needs only a small frequency table.
    """
    bins_by_kind = {"char": len(RARER_CLASSES) + 3, "word": WORD_BINS + 1}
    histograms = (
        profiles.filter("lang IS NOT NULL AND NOT base_failed AND n_words > 0")
        .select("lang", "text_hash", "char_counts", "word_counts")
        .distinct()
        .select(
            "lang",
            *[
                _normalize_counts(col(f"{kind}_counts")).alias(kind)
                for kind in bins_by_kind
            ],
        )
    )
    medians = {
        f"typical_{kind}_shares": [
            median(rint(col(kind)[i] * 1000)) for i in range(num_bins)
        ]
        for kind, num_bins in bins_by_kind.items()
    }
    return (
        histograms.groupBy("lang")
        .agg(
            count("*").alias("texts"),
            *[array(*m).alias(name) for name, m in medians.items()],
        )
        .filter(col("texts") >= rules.min_reference_texts)
    )


def _language() -> Column:
    return col("lang").cast("string").alias("lang")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` uses it."""
    return transform(array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _append_remainder(counts: list[Column], total: Column) -> Column:
    def append_other_bin(bin_counts: Column) -> Column:
        return array_append(bin_counts, (total - _array_sum(bin_counts)).cast("int"))

    return _let(array(*counts).cast("array<int>"), append_other_bin)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return _let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _skip_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))
