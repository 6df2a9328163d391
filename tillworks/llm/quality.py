"""Document quality filtering: two fixed rules, then outlier detection within each peer group.

Typical values vary by language and source, so the outlier test has no per-statistic thresholds.
A document is rejected if its statistics are jointly far from the robust centre of its peer group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    log,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm import robust_covariance
from tillworks.llm.arrays import let
from tillworks.llm.corpus import WORD_PATTERN, broadcast_if_small, coalesce_empty
from tillworks.sources.scratch import ScratchFolder

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Minimum standard deviation per transformed feature, so that harmless variation is not flagged
# in a near-uniform peer group.
MIN_STDDEVS = {
    "word_length": 0.05,
    "symbols": 0.04,
    "capitals": 0.04,
    "non_letters": 0.06,
    "repeated_lines": 0.15,
    "repeated_words": 0.12,
}


def assess_quality(
    docs: DataFrame, false_positive_rate: float = 1e-6, min_peers: int = 50
) -> DataFrame:
    """Return each row's text statistics, Mahalanobis ``distance`` from its peers and ``kept`` flag.

    See `compute_text_statistics` for the statistics and base rules. Peers are the documents with
    the same ``lang`` and ``source`` that pass the base rules, with null treated as a regular value.
    A group smaller than ``min_peers`` falls back to the model for its whole language. If that is
    also too small, the distance is null and only the base rules apply.

    Null or empty texts have no words and fail the base rules. Long texts are not truncated.
    Duplicate rows are counted separately and get the same result. Other columns are ignored, and
    an empty input gives an empty result.

    Args:
        false_positive_rate: the expected rejection rate if the features were normally distributed.
    """
    scratch = ScratchFolder(docs.sparkSession)
    features = scratch.keep(compute_text_statistics(docs)).withColumns(
        _variance_stabilized_features()
    )
    peer_key = to_json(array("lang", "source"))
    lang_key = to_json(array("lang"))
    passed = features.filter(~col("base_failed"))
    points = passed.select(
        explode(array(peer_key, lang_key)).alias("group"), *MIN_STDDEVS
    )
    models = scratch.keep(
        robust_covariance.fit(points, MIN_STDDEVS, min_points=min_peers)
    )

    groups = passed.select("lang", "source").distinct()
    model_keys = groups.select(
        peer_key.alias("peers"), explode(array(peer_key, lang_key)).alias("group")
    )
    most_specific_model = max_by(
        struct("center", "precision"), col("group") == col("peers")
    )
    peer_models = (
        model_keys.join(models, "group")
        .groupBy("peers")
        .agg(most_specific_model.alias("model"))
    )
    peer_models, metrics = scratch.keep_measured(
        peer_models.select("peers", "model.*"), n_rows=F.count("*")
    )
    peer_models = broadcast_if_small(
        peer_models, metrics["n_rows"] * len(MIN_STDDEVS) ** 2
    )

    squared_distance = robust_covariance.squared_distance(list(MIN_STDDEVS))
    is_inlier = squared_distance <= robust_covariance.chi_square_quantile(
        1 - false_positive_rate, len(MIN_STDDEVS)
    )
    return features.join(peer_models, peer_key == col("peers"), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & coalesce(is_inlier, lit(True))).alias("kept"),
        F.round(sqrt(squared_distance), 3).alias("distance"),
        "fingerprint",
    )


def fingerprint(docs: DataFrame) -> Column:
    """Hash the columns that quality checks depend on, to distinguish rows without a unique id."""
    return xxhash64(to_json(array(docs["lang"], docs["source"])), docs["text"])


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text, and set ``base_failed`` if it is too short or repetitive.

    ``n_dup_lines`` counts the lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.
    """
    text = coalesce_empty("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    stats = tokenized.select(
        "doc_id",
        "lang",
        "source",
        fingerprint(tokenized).alias("fingerprint"),
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by a 64-bit hash to make duplicates adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["hash"].isin(
                *(get(trigrams, index + offset)["hash"] for offset in (-1, 1))
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(positions)))

    def make_trigram(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(trigram_hash.alias("hash"), start.alias("start"))

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), make_trigram))
    return when(size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def _variance_stabilized_features() -> dict[str, Column]:
    """Transform the statistics so that their variance is roughly independent of their mean."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(try_divide(numerator, denominator)))

    return {
        "word_length": log(try_divide("word_chars", "n_words")),
        "symbols": arcsine_sqrt_ratio("n_symbols", "word_chars"),
        "capitals": arcsine_sqrt_ratio("n_capitals", "word_chars"),
        "non_letters": arcsine_sqrt_ratio("n_non_letters", "word_chars"),
        "repeated_lines": arcsine_sqrt_ratio("n_dup_lines", "n_lines"),
        "repeated_words": arcsine_sqrt_ratio("n_repeat_words", "n_words"),
    }
