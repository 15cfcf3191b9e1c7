"""Personal data (PII) detection using fixed rules and identifiers bootstrapped from the context of rule matches.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Seeds and all other identifier-like
tokens are instances, and the words around each mention form its patterns. Spark scores this bipartite graph
iteratively: pattern reliability comes from known instances, and an unknown instance's confidence from its reliable
patterns. For example, if "account holder: X" occurs with many addresses, a user name in that position is detected,
then all its other mentions, and then their contexts. An instance counts once per pattern, regardless of duplicates.

The graph covers the whole corpus and stores instances only as hashes. A null text has no spans and stays null when
redacted. Findings depend only on the texts, so identical texts get identical spans regardless of their ids.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.llm.frames import join_lookup, materialize
from pulseward.llm.spans import (
    ARROW_SPANS,
    SPANS,
    Rule,
    Span,
    coverage_fractions,
    find_spans,
    merge_spans,
)
from pulseward.llm.texts import (
    batch_udf,
    nondeterministic_udf,
    text_digest,
    sanitized_text,
)
from pulseward.session import broadcast_if_small

DISCOVERED = "identifier"
MIN_IDENTIFIER_LENGTH = 6
CONTEXT_CHARACTERS = 48


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# The first two patterns also consume invalid runs, to avoid rescanning a long run from each character.
SEED_RULES = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
        "@",
    ),
    Rule(
        "ip",
        re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
        _is_ip_address,
        r"\.[0-9]+\.[0-9]+\.[0-9]",
    ),
    Rule(
        "card",
        re.compile(r"[0-9]+(?:[ -][0-9]+)*"),
        _is_card_number,
        r"[0-9](?:[ -]?[0-9]){12}",
    ),
    Rule(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_digits(match)) <= 15,
        r"\+[0-9]",
    ),
)
SEED_KINDS = tuple(rule.kind for rule in SEED_RULES)

_TOKEN = re.compile(
    r"""(?:[^\W\d_]++[ ,]++)+                                              # plain words, passed over in one step
        | ( (?>\(?[0-9](?:[ ().-]{0,2}[0-9]){1,33}) (?![\w@]|[.+/-]\w)     # digits in groups
          | [\w@]++ (?:[.+/\[\]-]++[\w@]++)* )                             # a word, or several tied by punctuation
    """,
    re.VERBOSE,
)
_IDENTIFYING = r"[0-9@_\[]"
_CANDIDATES = Rule(
    DISCOVERED,
    _TOKEN,
    lambda match: len(match[1] or "") >= MIN_IDENTIFIER_LENGTH
    and re.search(_IDENTIFYING, match[1]),
    _IDENTIFYING,
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Pattern scoring settings. Reliability is the total confidence of known instances divided by a weighted count.

    The count is the number of known instances, plus ``prior`` to discount patterns with low support, plus
    ``unknown_weight`` per unknown instance, which may be a new identifier or a sign of an uninformative pattern.
    """

    min_reliability: float = 0.7
    unknown_weight: float = 0.25
    prior: float = 1.0
    max_iterations: int = 3


def with_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``spans``: seeds ordered by kind and start, followed by discovered identifiers ordered by start."""

    def find_seeds(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, SEED_RULES), ARROW_SPANS)

    seeds_udf = batch_udf(docs.sparkSession, find_seeds, SPANS)
    # Pack the digest with the seeds so that the text is not shuffled if the caller drops it.
    seed_struct = F.struct(
        text_digest().alias("digest"), seeds_udf(sanitized_text()).alias("seeds")
    )
    discovered = discover_identifiers(docs, settings)
    rows, entry = join_lookup(
        docs.withColumn("spans", seed_struct), discovered, digest=F.col("spans.digest")
    )
    return rows.withColumn(
        "spans", F.concat("spans.seeds", _spans_or_empty(entry))
    ).drop(entry)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each finding with a placeholder for its kind, such as ``[EMAIL]``. Overlapping findings are merged."""

    def redact(texts: pa.Array, discovered: pa.Array) -> pa.Array:
        discovered_spans = (
            [Span(**span) for span in spans] for spans in discovered.to_pylist()
        )
        spans = map(list.__add__, find_spans(texts, SEED_RULES), discovered_spans)
        return pa.array(list(map(_redact_text, texts.to_pylist(), spans)), pa.string())

    rows, entry = join_lookup(
        docs, discover_identifiers(docs, settings), digest=text_digest()
    )
    redacted = nondeterministic_udf(docs.sparkSession, redact, "string")(
        sanitized_text(), _spans_or_empty(entry)
    )
    return rows.withColumn("text", F.when(F.col("text").isNotNull(), redacted)).drop(
        entry
    )


def discover_identifiers(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return the non-seed ``spans`` found by bootstrapping, keyed by ``digest``. Texts with none are omitted."""
    mentions = _extract_mentions(docs)
    matches = mentions.filter(~F.col("is_seed")).join(
        _bootstrap_instances(_build_edges(mentions), settings), "instance", "left_semi"
    )
    span = F.struct(F.lit(DISCOVERED).alias("kind"), "start", "end")
    return materialize(
        matches.groupBy("digest").agg(F.array_sort(F.collect_set(span)).alias("spans")),
        "identifiers",
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract every seed and candidate with its text digest, offsets, and hashed value and patterns."""
    fields = {
        "start": pa.int32(),
        "end": pa.int32(),
        "is_seed": pa.bool_(),
        "value": pa.string(),
    }
    arrow_type = pa.list_(pa.struct(fields | {"patterns": pa.list_(pa.string())}))

    def find_mentions(texts: pa.Array) -> pa.Array:
        results = map(
            _find_text_mentions,
            texts.to_pylist(),
            find_spans(texts, SEED_RULES),
            find_spans(texts, [_CANDIDATES]),
        )
        return pa.array(list(results), arrow_type)

    return_type = "array<struct<start: int, end: int, is_seed: boolean, value: string, patterns: array<string>>>"
    mentions_udf = batch_udf(docs.sparkSession, find_mentions, return_type)
    mentions = docs.select(
        text_digest().alias("digest"), mentions_udf(sanitized_text()).alias("all")
    )
    patterns = F.transform("patterns", lambda pattern: F.xxhash64(pattern))
    hashes = {"instance": F.xxhash64(F.lower("value")), "patterns": patterns}
    return materialize(
        mentions.select("digest", F.inline("all")).withColumns(hashes).drop("value"),
        "mentions",
    )


def _find_text_mentions(
    text: str, seeds: list[Span], candidates: list[Span]
) -> list[tuple]:
    unknown = [
        span
        for span, coverage in zip(candidates, coverage_fractions(candidates, seeds))
        if not coverage
    ]
    return [
        (
            start,
            end,
            kind != DISCOVERED,
            text[start:end],
            _context_patterns(text, start, end),
        )
        for kind, start, end in seeds + unknown
    ]


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return word trigrams with the mention masked as ``*``, plus the preceding word with a letters/digits tag."""
    sides = (
        text[max(0, start - CONTEXT_CHARACTERS) : start],
        text[end : end + CONTEXT_CHARACTERS],
    )
    before, after = (
        re.findall(r"\w+", re.sub(r"\d+", "0", side.lower())) for side in sides
    )
    context = [*before[-2:], "*", *after[:2]]
    shape = "letters" if any(map(str.isalpha, text[start:end])) else "digits"
    trigrams = [" ".join(context[i : i + 3]) for i in range(len(context) - 2)]
    return trigrams + [f"{word} *{shape}" for word in before[-1:]]


def _build_edges(mentions: DataFrame) -> DataFrame:
    """Materialize the distinct (``instance``, ``pattern``) edges. ``is_seed`` is true if any mention is a seed."""
    pairs = mentions.select(
        "instance", "is_seed", F.explode("patterns").alias("pattern")
    )
    return materialize(
        pairs.groupBy("instance", "pattern").agg(F.bool_or("is_seed").alias("is_seed")),
        "graph",
    )


def _bootstrap_instances(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return each ``instance`` that is a seed or has a reliable pattern, with its ``confidence``."""
    seeds = edges.filter("is_seed").select("instance", F.lit(1.0).alias("reliability"))
    confidence = (1 - F.product(1 - F.col("reliability"))).alias("confidence")
    n_unknown = F.count("*") - F.count("confidence")
    weighted_count = (
        F.count("confidence") + settings.unknown_weight * n_unknown + settings.prior
    )
    # Round so that floating-point summation order does not affect the result.
    reliability = F.round(F.sum("confidence") / weighted_count, 9).alias("reliability")
    known = materialize(seeds.groupBy("instance").agg(confidence), "instances")
    n_known = known.count()
    for _ in range(settings.max_iterations):
        scores = (
            edges.join(known, "instance", "left").groupBy("pattern").agg(reliability)
        )
        reliable_patterns = materialize(
            scores.filter(F.col("reliability") >= settings.min_reliability), "patterns"
        )
        evidence = (
            edges.join(broadcast_if_small(reliable_patterns), "pattern")
            .select(*seeds.columns)
            .unionByName(seeds)
        )
        known = materialize(evidence.groupBy("instance").agg(confidence), "instances")
        n_before, n_known = n_known, known.count()
        if n_known == n_before:
            break
    return known


def _spans_or_empty(entry: Column) -> Column:
    return F.coalesce(entry["spans"], F.array().cast(SPANS))


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in merge_spans(spans):
        parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = span.end
    return "".join([*parts, text[position:]])
