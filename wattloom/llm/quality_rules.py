"""Heuristic quality filters for texts that are too short, repetitive, or outliers for their language.

Uses only built-in Spark functions, and each text is evaluated within its own row.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode_outer,
    find_in_set,
    get,
    least,
    length,
    lit,
    log2,
    ltrim,
    median,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wattloom.functions.projection import let, alias_columns, with_columns_once
from wattloom.llm.columns import (
    array_sum,
    or_empty,
    restore_columns,
    stash_columns,
    split_words,
)
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5

_RESULT_COLUMNS = (
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)
_START_BITS = 31
_WORD_BUCKETS = 2**13
_TOTALS_BUCKET = -1
_SYMBOLS = "#*$%&|<>"
# Character classes as (Unicode categories, extra characters): ordinary prose, uppercase, digits, other whitespace
# and basic punctuation. Each character gets the first matching class, and unmatched ones form an additional class.
_CHAR_CLASSES = (
    (("Ll", "Lo", "Lm", "M"), " "),
    (("Lu", "Lt"), ""),
    (("N",), ""),
    (("Z",), "\t\n\v\f\r"),
    (("Pd", "Pi", "Pf"), ".,;:'\"()、。，"),
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    Short texts have noisy histograms, so a distance is computed only for texts of at least ``min_chars_to_compare``
    or ``min_words_to_compare``, and its squared threshold is raised by ``noise_allowance`` times the number of bins
    per word. A language needs ``min_reference_texts`` sufficiently long texts to have a reference. Its common words
    are the top ``common_words`` by document frequency, limited to those in more than half of its texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 100
    noise_allowance: float = 0.25
    min_reference_texts: int = 10
    common_words: int = 24


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    references: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to documents with ``text, lang``, replacing same-named columns.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once;
    - ``base_failed``: whether there are too few words or too many repeated ones;
    - ``char_distance``, ``word_distance``: distances from the language's reference, null if a minimum isn't met;
    - ``kept``: whether the base rules pass and neither distance exceeds its threshold.

    ``references`` comes from :func:`build_language_references` and is built from ``documents`` by default. Null texts
    are treated as empty and fail. Rows are evaluated independently, without truncation or deduplication. Only the
    base rules apply to a language with no reference. Empty input gives empty output.
    """
    references = (
        build_language_references(documents, rules)
        if references is None
        else references
    )
    rows = LookupTable(references, "lang").attach_to(
        stash_columns(documents, lang=col("lang"), text=or_empty("text"))
    )
    return restore_columns(
        _with_verdict(_with_text_metrics(rows, rules), rules),
        documents,
        *_RESULT_COLUMNS,
    )


def evaluate_quality_by_id(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and the columns added by :func:`evaluate_quality` for each ``doc_id, text, lang`` row.

    Other input columns are ignored. Without the text, the metrics are small enough to checkpoint. The character class
    references are then computed from the checkpoint, which saves a pass over the corpus.
    """
    rows = documents.select("doc_id", "lang", or_empty("text").alias("text"))
    word_lookup = LookupTable(
        _word_references(_filter_by_min_words(rows, rules), rules), "lang"
    )
    required_cols = [
        "doc_id",
        "lang",
        *METRIC_COLUMNS,
        "chars",
        "class_counts",
        "word_distance",
        "word_bins",
    ]
    metrics_df = checkpoint(
        _with_text_metrics(word_lookup.attach_to(rows), rules).select(required_cols)
    )
    class_lookup = LookupTable(
        _class_references(
            metrics_df.filter(col("chars") >= rules.min_chars_to_compare), rules
        ),
        "lang",
    )
    return _with_verdict(class_lookup.attach_to(metrics_df), rules).select(
        "doc_id", *_RESULT_COLUMNS
    )


def build_language_references(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``class_shares``, ``common_words`` and ``word_shares`` per ``lang`` from all sufficiently long texts.

    Class shares are medians and common words must occur in most texts, so the references are robust to a minority
    of junk or duplicate texts. Texts with an unknown (null) language get class shares only.
    """
    texts_df = _filter_by_min_words(documents, rules)
    class_references_df = _class_references(_with_class_counts(texts_df), rules)
    return class_references_df.join(
        _word_references(texts_df, rules).drop(USES), "lang", "left"
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the distance (0 to 1) between two unnormalised histograms, or null if either is null or all zeros."""

    def normalise(counts: Column) -> Column:
        return let(
            array_sum(counts, "double"),
            lambda total: transform(counts, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        let(first, normalise),
        let(second, normalise),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(array_sum(terms, "double")) / 2)


def _with_text_metrics(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Add all metrics that need the raw ``text``. Requires the language's ``common_words`` and ``word_shares``."""
    text, words = col("text"), col("words")
    # Keep these two projections separate from the higher-order functions so that they can use codegen.
    rows = with_columns_once(_with_class_counts(rows), words=split_words(text))
    rows = with_columns_once(rows, word_chars=length(concat_ws("", words)).cast("long"))
    word_distance = jensen_shannon_distance(
        _word_counts(words, col("common_words")), col("word_shares")
    )
    return with_columns_once(
        rows,
        n_words=size(words).cast("long"),
        n_symbols=length(regexp_replace("unclassed", f"[^{_SYMBOLS}]+", "")).cast(
            "long"
        ),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(words),
        word_distance=when(size(words) >= rules.min_words_to_compare, word_distance),
        word_bins=size("word_shares"),
    )


def _with_verdict(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``char_distance`` and the ``base_failed`` and ``kept`` flags. Requires the language's ``class_shares``."""
    char_distance = jensen_shannon_distance(col("class_counts"), col("class_shares"))
    rows = with_columns_once(
        metrics_df,
        char_distance=when(col("chars") >= rules.min_chars_to_compare, char_distance),
    )
    n_words = col("n_words")

    def exceeds_threshold(
        distance_col: str, threshold: float, num_bins: Column
    ) -> Column:
        noise = try_divide(rules.noise_allowance * num_bins, n_words)
        return coalesce(col(distance_col) > sqrt(threshold**2 + noise), lit(False))

    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, lit(_NUM_CHAR_CLASSES)
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, col("word_bins")
    )
    return rows.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_char_outlier | is_word_outlier),
        }
    )


def _filter_by_min_words(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Select ``lang, text`` for texts of at least ``min_chars_to_compare`` characters, counting only that prefix."""
    min_chars = rules.min_chars_to_compare
    return documents.select("lang", "text").filter(
        length(substring("text", 1, min_chars)) >= min_chars
    )


def _class_references(class_counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are rounded to thousandths, so an exact median needs at most about a thousand counters.
    """
    counts = col("class_counts")
    medians = [
        median(rint(1000.0 * counts[i] / col("chars"))) / 1000
        for i in range(_NUM_CHAR_CLASSES)
    ]
    references_df = class_counts_df.groupBy("lang").agg(
        count("*").alias(USES), array(*medians).alias("class_shares")
    )
    return references_df.filter(col(USES) >= rules.min_reference_texts)


def _word_references(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's common words and their shares from candidate words' document and term frequencies.

    An empty-string sentinel is added to each text to aggregate the per-language totals.
    """
    texts_df = texts_df.filter(col("lang").isNotNull())
    tokenised_df = with_columns_once(texts_df, words=split_words("text"))
    word_lists = posexplode(array(array_union(lit([""]), "words"), "words")).alias(
        "list_no", "listed"
    )
    words_df = (
        tokenised_df.select("lang", size("words").alias("word_count"), word_lists)
        .select("lang", "word_count", "list_no", explode_outer("listed").alias("word"))
        .join(
            broadcast(_frequent_buckets(texts_df, rules)),
            _word_bucket(col("word")) == col("bucket"),
            "left_semi",
        )
    )
    is_distinct_list = col("list_no") == 0
    occurrences = when(col("word") == "", col("word_count")).otherwise(col("list_no"))
    counts_df = words_df.groupBy("lang", "word").agg(
        count_if(is_distinct_list).alias("texts"), F.sum(occurrences).alias("n")
    )

    doc_frequency = when(
        col("word").rlike(r"\A[\p{L}\p{M}]*\z"), col("texts")
    ).otherwise(0)
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("texts"), "word"))
    ranked_df = counts_df.withColumn("texts", doc_frequency).withColumn("rank", rank)
    top_words_df = ranked_df.filter(col("rank") <= rules.common_words + 1)
    by_lang_df = top_words_df.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "texts", "n"))).alias("top")
    )
    totals = col("top")[0]
    common_words = F.filter(
        "top",
        lambda entry: (entry["rank"] > 1) & (2 * entry["texts"] > totals["texts"]),
    )
    histogram = array_append(
        common_words["n"], totals["n"] - array_sum(common_words["n"])
    )
    shares = transform(histogram, lambda n: try_divide(n, totals["n"]))
    columns = {
        USES: totals["texts"],
        "common_words": common_words["word"],
        "word_shares": shares,
    }
    return by_lang_df.select("lang", *alias_columns(columns)).filter(
        col(USES) >= rules.min_reference_texts
    )


def _frequent_buckets(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the hash buckets, out of a fixed number, that may contain a word found in over half a language's texts.

    A bucket's count is an upper bound on the count of each of its words, so no common word is missed and the long
    tail of the vocabulary need not be shuffled (Fang et al., 1998).
    """
    # Grouping by two integers is twice as fast as grouping by a string and an integer.
    hashed_lang_df = texts_df.withColumn("lang", xxhash64("lang"))
    word_lists_df = hashed_lang_df.select(
        "lang", explode_outer(array(lit([""]), split_words("text"))).alias("listed")
    )
    words_df = word_lists_df.select("lang", explode_outer("listed").alias("word"))
    counts_df = words_df.groupBy(
        "lang", _word_bucket(col("word")).alias("bucket")
    ).count()
    num_texts = F.max(when(col("bucket") == _TOTALS_BUCKET, col("count"))).over(
        Window.partitionBy("lang")
    )
    is_frequent = (2 * col("count") > col("texts")) & (
        col("texts") >= rules.min_reference_texts
    )
    return checkpoint(
        counts_df.withColumn("texts", num_texts)
        .filter(is_frequent)
        .select("bucket")
        .distinct()
    )


def _word_bucket(word: Column) -> Column:
    return when(word == "", _TOTALS_BUCKET).otherwise(
        F.hash(word).bitwiseAND(_WORD_BUCKETS - 1)
    )


def _with_class_counts(rows: DataFrame) -> DataFrame:
    """Add the length of ``text`` (``chars``), its ``class_counts`` and its unmatched characters (``unclassed``).

    Classes are stripped sequentially, so only the first regex scans the full text. Java matches an explicit list of
    Latin-1 characters much faster than a Unicode category, so the Latin-1 members of every class are stripped first.
    """
    latin1_categories = {
        chr(code): unicodedata.category(chr(code)) for code in range(256)
    }
    latin1_patterns = [
        re.escape(
            "".join(
                char
                for char, category in latin1_categories.items()
                if category.startswith(categories) or char in extras
            )
        )
        for categories, extras in _CHAR_CLASSES
    ]
    unicode_patterns = [
        "".join(rf"\p{{{category}}}" for category in categories) + re.escape(extras)
        for categories, extras in _CHAR_CLASSES
    ]

    def strip_classes(
        remaining: Column, patterns: list[str], lengths: list[Column]
    ) -> Column:
        lengths = [*lengths, length(remaining)]
        if not patterns:
            return struct(array(*lengths).alias("lengths"), remaining.alias("rest"))
        return let(
            regexp_replace(remaining, f"[{patterns[0]}]+", ""),
            lambda stripped: strip_classes(stripped, patterns[1:], lengths),
        )

    lengths = col("removal.lengths")
    removed_counts = [
        lengths[step] - lengths[step + 1] for step in range(2 * len(_CHAR_CLASSES))
    ]
    counts = [
        n_latin1 + n_unicode
        for n_latin1, n_unicode in zip(
            removed_counts, removed_counts[len(_CHAR_CLASSES) :]
        )
    ]
    return with_columns_once(
        rows, removal=strip_classes(col("text"), latin1_patterns + unicode_patterns, [])
    ).select(
        *rows.columns,
        lengths[0].alias("chars"),
        array(*counts, lengths[len(removed_counts)]).alias("class_counts"),
        col("removal.rest").alias("unclassed"),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    """Build a histogram with one bin per common word and a final bin for all other words."""

    def build_histogram(positions: Column) -> Column:
        counts = transform(
            common_words,
            lambda _, index: size(positions) - size(array_remove(positions, index + 1)),
        )
        return array_append(counts, size(words) - size(positions))

    positions = let(
        array_join(common_words, ","),
        lambda vocab_csv: transform(words, lambda word: find_in_set(word, vocab_csv)),
    )
    return let(array_remove(positions, 0), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(string.whitespace)) != ""
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes. In the rest, n-grams that share a hash are compared as strings.
    """

    # Inside a lambda, slice() would copy the whole array for every n-gram.
    def get_ngram(items: Column, start: Column) -> list[Column]:
        return [
            items[start],
            *(items[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = sequence(lit(0), size(words) - WINDOW_WORDS)
        return transform(starts, lambda start: xxhash64(*get_ngram(word_hashes, start)))

    def extract_hash(key: Column) -> Column:
        return shiftright(key, _START_BITS)

    # The hash is the first field, so candidates sorted by hash are already in order for the next sort.
    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            extract_hash(key),
            concat_ws(" ", *get_ngram(words, start)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return array_sum(span_lengths)

    def count_from_hashes(hashes: Column) -> Column:
        keys = transform(
            hashes, lambda ngram_hash, start: shiftleft(ngram_hash, _START_BITS) + start
        )
        candidates = _filter_duplicate_keys(keys, extract_hash)
        duplicates = _filter_duplicate_keys(
            transform(candidates, decode_key), lambda entry: entry["text"]
        )
        covered_count = let(sort_array(duplicates["start"]), count_covered_words)
        return when(size(array_distinct(hashes)) < size(hashes), covered_count)

    hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    return coalesce(
        when(size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)),
        lit(0).cast("long"),
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, index - 1))) | (
                key(entry) == key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_adjacent_duplicates)
