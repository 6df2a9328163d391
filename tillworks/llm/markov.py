"""Character-level Markov models of random strings and identifiers, scored in one expression."""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    explode,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    substring,
)

from tillworks.llm.arrays import let

# The models' alphabet, grouped by character class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Interpolation weight of the class-level model, which smooths the probability of unseen bigrams.
BACKOFF = 0.2

_CLASS_BY_CHAR = {char: members for members in CHARACTER_CLASSES for char in members}
_CODE_POINTS = range(ord(min(_CLASS_BY_CHAR)), ord(max(_CLASS_BY_CHAR)) + 1)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log ratios of transition probabilities in random versus ordinary strings."""

    log_ratios: Mapping[str, float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token of two or more alphabet characters, in nats. Higher means more random."""
        flat_ratios = [
            self.log_ratios.get(chr(a) + chr(b), 0)
            for a, b in product(_CODE_POINTS, repeat=2)
        ]
        lookup = from_json(
            lit(json.dumps(flat_ratios, separators=(",", ":"))), "array<double>"
        )

        def sum_log_ratios(ascii_bytes: Column) -> Column:
            def char_index(pos: Column) -> Column:
                return (
                    F.ascii(substring(ascii_bytes, pos, 1).cast("string"))
                    - _CODE_POINTS.start
                )

            return aggregate(
                sequence(lit(2), length(ascii_bytes)),
                lit(0.0),
                lambda acc, pos: acc
                + lookup[char_index(pos - 1) * len(_CODE_POINTS) + char_index(pos)],
            )

        # Cast to binary for constant-time indexing; strings must be scanned from the start.
        return let(token.cast("binary"), sum_log_ratios)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to ``token`` values labelled with ``is_random``.

    Null tokens, null labels and unknown characters are skipped. Bigrams are counted in Spark, so
    fewer than 9,000 rows are collected regardless of the number of samples.
    """
    bigrams = explode(
        regexp_extract_all("token", lit(f"(?=({CHARACTER_PATTERN}{{2}}))"), 1)
    )
    bigrams_df = samples.filter(isnotnull("is_random")).select(
        "is_random", bigrams.alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    random_probs = _transition_probabilities(counts[True])
    ordinary_probs = _transition_probabilities(counts[False])
    return RandomnessModel(
        {
            bigram: round(math.log(random_probs[bigram] / ordinary_probs[bigram]), 2)
            for bigram in random_probs
        }
    )


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Return the smoothed probability of each bigram's second character given its first."""
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[_CLASS_BY_CHAR[first]] += count
        class_transitions[_CLASS_BY_CHAR[first], _CLASS_BY_CHAR[second]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_BY_CHAR[first]
        target = _CLASS_BY_CHAR[second]
        class_prob = (class_transitions[source, target] + 1) / (
            class_totals[source] + len(CHARACTER_CLASSES)
        )
        backoff_prob = class_prob / len(target)
        bigram_prob = (counts[first + second] + backoff_prob) / (char_totals[first] + 1)
        return BACKOFF * backoff_prob + (1 - BACKOFF) * bigram_prob

    return {
        a + b: estimate_probability(a, b) for a, b in product(_CLASS_BY_CHAR, repeat=2)
    }
