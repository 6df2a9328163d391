"""Detect and redact secrets, using regexes for known formats and a randomness model for others."""

import codecs
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    crc32,
    decode,
    encode,
    exists,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from tillworks.llm.arrays import let, scan
from tillworks.llm.corpus import coalesce_empty, select_texts, training_sample
from tillworks.llm.markov import CHARACTER_PATTERN, RandomnessModel


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is capture group ``group``, which must end the match and have at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    SecretRule("hex", "[0-9a-f]{24,}", group=0, min_length=24),
)
# Matches the candidate tokens scored by the Markov models.
RANDOM_TOKEN_RULE = SecretRule(
    "random", f"{CHARACTER_PATTERN}{{16,}}", group=0, min_length=16
)

# Common words from source code and config files, so identifiers score as non-random in any corpus.
CODE_WORDS = """
    abstract access account adapter add address api application array async attribute
    authentication background base buffer build button cache callback cancel change check class
    client close column component config connection container content context controller count
    create current customer data database default delete description dispatch document download
    element enabled environment error event exception execute export factory field file filter
    find format function get global group handler header http id image import index initialize
    input instance interface invalid item java json key label layout length library license list
    listener load local lock logger manager map max message method model module name network new
    node null number object offset option output package parameter parse path payload pointer
    position private process project property provider proxy public query queue read register
    remove render repository request resource response result retry row schema search security
    select server service session set size source state status stream string style system table
    task template test thread timeout type update url user utf8 utils v2 validate value version
    view width window with worker write x86 xml 10 64 256 2024
""".split()


def build_training_samples(
    docs: DataFrame, max_docs: int = 400, max_per_doc: int = 100
) -> DataFrame:
    """Build auto-labelled ``token`` and ``is_random`` rows for `markov.train_randomness_model`.

    Negative samples are numbers, and short phrases formatted in common identifier styles. They come
    from `CODE_WORDS` and from up to ``max_docs`` texts, with at most ``max_per_doc`` from each.
    Positive samples are the keys found in those texts, and digests in common key encodings.
    """
    texts = training_sample(select_texts(docs), max_docs)
    secret_pattern = "|".join(f"(?:{rule.pattern})" for rule in BASE_RULES)
    key_pattern = "|".join(rule.pattern for rule in BASE_RULES if rule.group == 0)

    def extract_samples(text: Column, pattern: str, is_random: bool) -> Column:
        tokens = F.slice(regexp_extract_all(text, lit(pattern), 0), 1, max_per_doc)
        return transform(tokens, lambda token: _labelled_sample(token, is_random))

    redacted_text = regexp_replace("text", secret_pattern, ".")
    phrases = extract_samples(
        redacted_text, "[A-Za-z0-9]+(?: [A-Za-z0-9]+){0,2}", False
    )
    corpus_samples = texts.select(
        inline(concat(phrases, extract_samples(col("text"), key_pattern, True)))
    )

    row_id = col("id")
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    phrase = concat_ws(
        " ", *(_choose_by_hash(vocabulary, row_id * 3 + i) for i in range(3))
    )
    non_random_token = when(row_id % 10 == 0, crc32(phrase).cast("string")).otherwise(
        phrase
    )
    synthetic_pair = F.array(
        _labelled_sample(non_random_token, False),
        _labelled_sample(_random_string(row_id), True),
    )
    samples = corpus_samples.union(
        docs.sparkSession.range(30_000).select(inline(synthetic_pair))
    )
    formatted_token = when(col("is_random"), col("token")).otherwise(
        _as_identifier(col("token"))
    )
    return samples.withColumn("token", formatted_token)


def find_spans(
    text: Column | str, model: RandomnessModel, min_log_ratio: float = 10.0
) -> Column:
    """Return all secrets in a text as an array of ``kind``, ``start``, ``end`` and ``secret_at``.

    A span covers the full match, so an assignment starts at its keyword and its value starts at
    ``secret_at``. Offsets are zero-based code points, and ``end`` is exclusive. Matches of one kind
    are leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by start,
    then by rule order. A token has the kind ``random`` if its log-likelihood ratio is at least
    ``min_log_ratio`` nats.

    A null or empty text has no spans. Rows are processed independently, so ids, duplicates and
    other columns do not affect the result.
    """
    text = coalesce_empty(text)
    rule_spans = [
        _find_rule_spans(
            text,
            rule,
            rank,
            lambda secret, rule=rule: F.length(secret) >= rule.min_length,
        )
        for rank, rule in enumerate(BASE_RULES)
    ]

    def looks_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_log_ratio

    rule_spans.append(
        _find_rule_spans(text, RANDOM_TOKEN_RULE, len(rule_spans), looks_random)
    )
    return transform(
        sort_array(concat(*rule_spans)), lambda span: span.dropFields("rank")
    )


def redact(text: Column, spans: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each run of overlapping or adjacent secrets with one ``placeholder``.

    Text without secrets, including null, is returned unchanged.
    """

    def replace_spans(bound_spans: Column, utf32: Column) -> Column:
        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            gap_bytes = substring(utf32, 4 * prev_end + 1, 4 * (next_start - prev_end))
            gap_text = decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")
            return when(
                (prev_end < next_start)
                | (prev_end == 0)
                | (4 * next_start == F.length(utf32)),
                gap_text,
            )

        # With starts and ends sorted independently, a gap exists exactly where an end precedes the
        # next start. The other pairs yield null, which array_join skips.
        ends = array_prepend(sort_array(bound_spans["end"]), 0)
        starts = array_append(sort_array(bound_spans["secret_at"]), F.length(text))
        return array_join(zip_with(ends, starts, extract_gap), placeholder)

    def redact_if_needed(bound_spans: Column) -> Column:
        redacted = let(
            encode(text, "UTF-32"), lambda utf32: replace_spans(bound_spans, utf32)
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    fields = ("kind", "start", "end")
    entries = transform(spans, lambda span: concat_ws(":", *map(span.getField, fields)))
    return array_join(entries, ",")


def _find_rule_spans(
    text: Column, rule: SecretRule, rank: int, is_secret: Callable[[Column], Column]
) -> Column:
    """Return one rule's spans, deriving offsets from the cumulative lengths of matches and gaps."""
    pattern = lit(rule.pattern)

    def make_range(match: Column, end: Column) -> Column:
        return struct((end - F.length(match)).alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, pattern)
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            scan(lengths, lit(0), lambda acc, length: acc + length), 2, size(matches)
        )
        return zip_with(matches, ends, make_range)

    def make_span(secret: Column, match_range: Column) -> Column:
        return struct(
            match_range["start"].alias("start"),
            lit(rank).alias("rank"),
            match_range["end"].alias("end"),
            lit(rule.kind).alias("kind"),
            (match_range["end"] - F.length(secret)).alias("secret_at"),
        )

    def build_spans(secrets: Column) -> Column:
        match_ranges = let(regexp_extract_all(text, pattern, 0), locate_matches)
        spans = F.filter(
            zip_with(secrets, match_ranges, make_span),
            lambda span: span["secret_at"].isNotNull(),
        )
        return when(
            exists(secrets, lambda secret: secret.isNotNull()), spans
        ).otherwise(F.array())

    candidates = regexp_extract_all(text, pattern, rule.group)
    return let(
        transform(candidates, lambda candidate: when(is_secret(candidate), candidate)),
        build_spans,
    )


def _labelled_sample(token: Column, is_random: bool) -> Column:
    return struct(token.alias("token"), lit(is_random).alias("is_random"))


def _choose_by_hash(choices: Column, seed: Column) -> Column:
    return let(choices, lambda array: array[pmod(F.hash(seed), size(array))])


def _as_identifier(phrase: Column) -> Column:
    separator_variants = [
        translate(phrase, " ", separator) for separator in ("", "_", "-", "/")
    ]
    case_variants = translate(initcap(phrase), " ", ""), upper(
        translate(phrase, " ", "_")
    )
    return _choose_by_hash(F.array(*separator_variants, *case_variants), phrase)


def _random_string(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alnum = translate(base64, "+/=", "")
    encodings = digest, upper(digest), base64, translate(base64, "+/", "-_")
    return _choose_by_hash(
        F.array(*encodings, alnum, lower(alnum), upper(alnum)), seed
    ).substr(1, 32)
