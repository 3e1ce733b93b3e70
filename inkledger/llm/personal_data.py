"""Detect and redact personal data (PII) using known formats and bootstrapped context patterns.

Addresses and numbers with a verifiable format serve as seeds. The words preceding an identifier are its context
patterns, and patterns and identifiers form a bipartite graph. A pattern is trusted once most of its identifiers
are known PII. Its remaining identifiers are then labelled too, which may promote further patterns (Agichtein and
Gravano, "Snowball", 2000). This detects account numbers and usernames that have no predefined format.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.llm.arrays import let
from inkledger.llm.corpus import join_results, row_key, text_or_empty, document_struct
from inkledger.llm.spans import (
    find_matches,
    sort_spans,
    drop_overlapping_spans,
    mask_spans,
    span,
)
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import can_broadcast, shuffle_join, salted_join
from inkledger.sources.workspace import (
    CountedFrame,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

DISCOVERED_KIND = "identifier"

# Matches tokens of 6 to 64 characters containing a digit, underscore or at sign, which excludes ordinary words.
_IDENTIFIER_PATTERN = (
    r"(?<![\w@./-])(?=[A-Za-z./-]{0,63}+[0-9_@])[\w@][\w@./-]{4,62}\w(?![./-]*+[\w@])"
)
_WORD_SEPARATOR_PATTERN = r"\P{L}+"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn


class _PiiFormat(NamedTuple):
    pattern: str
    accept: Callable[[Column], Column]
    needs: str = ""


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear on very long runs.
_PII_FORMATS = {
    "email": _PiiFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        needs="@",
    ),
    "ip": _PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": _PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _PiiFormat(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        needs="+",
    ),
}
SEED_KINDS = tuple(_PII_FORMATS)
_ALL_KINDS = (*SEED_KINDS, DISCOVERED_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern must precede at least ``min_support`` distinct identifiers, and the fraction of its corpus
    occurrences followed by an identifier must be at least ``min_selectivity``. Its confidence, the smoothed mean
    score of its identifiers, must reach ``min_confidence``. Seeds score 1; any other identifier scores ``decay``
    times the confidence of its best trusted pattern. The decay bounds inference chains to limit semantic drift.
    """

    min_support: int = 3
    min_selectivity: float = 0.3
    min_confidence: float = 0.5
    decay: float = 0.9


def _extract_mentions(text: Column) -> Column:
    """Extract seeds and the identifiers that do not overlap them, as spans with hashed ``instance`` and ``patterns``."""

    def build_mentions(kind: str, matches: Column) -> Column:
        def to_mention(match: Column) -> Column:
            words = F.array_remove(
                F.split(F.lower(match["before"]), _WORD_SEPARATOR_PATTERN), ""
            )
            patterns = let(
                words,
                lambda w: _hash_context_patterns(
                    F.get(w, F.size(w) - 2), F.get(w, F.size(w) - 1)
                ),
            )
            instance = F.xxhash64(F.lower(match["value"]))
            return (
                span(match, F.lit(kind))
                .withField("instance", instance)
                .withField("patterns", patterns)
            )

        return F.transform(matches, to_mention)

    def append_identifiers(seeds: Column) -> Column:
        identifiers = build_mentions(
            DISCOVERED_KIND,
            find_matches(text, _IDENTIFIER_PATTERN, lambda value: F.lit(True)),
        )
        non_overlapping = drop_overlapping_spans(
            F.sort_array(F.concat(seeds, identifiers))
        )
        return F.concat(
            seeds,
            F.filter(
                non_overlapping, lambda mention: mention["kind"] == DISCOVERED_KIND
            ),
        )

    all_seeds = F.concat(
        *(
            build_mentions(kind, find_matches(text, *pii_format))
            for kind, pii_format in _PII_FORMATS.items()
        )
    )
    return F.when(text.rlike("[0-9_@]"), let(all_seeds, append_identifiers)).otherwise(
        F.array()
    )


def _hash_context_patterns(previous_word: Column, last_word: Column) -> Column:
    """Hash the unigram and bigram ending at ``last_word``. An entry is null if its first word is missing."""
    return F.array(
        F.when(last_word.isNotNull(), F.xxhash64(last_word)),
        F.when(previous_word.isNotNull(), F.xxhash64(previous_word, last_word)),
    )


def _count_pattern_occurrences(docs: DataFrame, patterns: CountedFrame) -> DataFrame:
    """Count pattern occurrences across the corpus, whether or not an identifier follows."""
    words_df = docs.select(
        F.split(F.lower(text_or_empty()), _WORD_SEPARATOR_PATTERN).alias("word")
    )
    previous_words = F.concat(F.array(F.lit(None).cast("string")), "word").alias(
        "earlier"
    )
    bigrams_df = words_df.select(F.inline(F.arrays_zip(previous_words, "word")))
    occurrences_df = bigrams_df.select(
        F.explode(_hash_context_patterns(F.col("earlier"), F.col("word"))).alias(
            "pattern"
        )
    )
    if can_broadcast(patterns.at_most):
        occurrences_df = occurrences_df.join(
            F.broadcast(patterns.rows.select("pattern")), "pattern", "semi"
        )
    return occurrences_df.groupBy("pattern").agg(F.count("*").alias("occurrences"))


def _build_pattern_graph(
    docs: DataFrame, mentions_df: DataFrame, config: BootstrapConfig
) -> CountedFrame:
    """Return distinct (``pattern``, ``instance``) edges for patterns with enough support and selectivity."""
    uses_df = mentions_df.select(
        "instance", F.explode("patterns").alias("pattern")
    ).dropna()
    edges_df = materialize(
        uses_df.groupBy("pattern", "instance").agg(F.count("*").alias("uses")),
        "pattern-uses",
    )
    pattern_stats_df = edges_df.groupBy("pattern").agg(
        F.count("*").alias("support"), F.sum("uses").alias("uses")
    )
    patterns = materialize_with_count(
        pattern_stats_df.where(F.col("support") >= config.min_support), "patterns"
    )
    selective_df = patterns.rows
    if patterns.at_most:
        counts_df = shuffle_join(
            patterns.rows, _count_pattern_occurrences(docs, patterns), ["pattern"]
        )
        selective_df = materialize(
            counts_df.where(
                F.col("uses") >= config.min_selectivity * F.col("occurrences")
            ),
            "cues",
        )
    graph_df = salted_join(
        edges_df,
        selective_df.select("pattern"),
        ["pattern"],
        ["instance"],
        few_rows=patterns.at_most,
    )
    return materialize_with_count(
        graph_df.select("pattern", "instance"), "pattern-graph"
    )


def _expand_seed_instances(
    graph: CountedFrame, seeds_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate scores until no new pattern is trusted. Return ``instance`` and ``score`` for seeds and inferred PII."""
    known_df = seeds_df.select("instance", F.lit(1.0).alias("score")).distinct()
    untrusted_edges = graph
    while untrusted_edges.at_most:
        scored_df = salted_join(
            untrusted_edges.rows, known_df, ["instance"], ["pattern"], "left"
        )
        confidence_df = scored_df.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence")
        )
        trusted_patterns = materialize_with_count(
            confidence_df.where(F.col("confidence") >= config.min_confidence),
            "trusted-patterns",
        )
        if not trusted_patterns.at_most:
            break
        edges_df = salted_join(
            untrusted_edges.rows,
            trusted_patterns.rows,
            ["pattern"],
            ["instance"],
            "left",
            trusted_patterns.at_most,
        )
        inferred_df = edges_df.select(
            "instance", (config.decay * F.col("confidence")).alias("score")
        ).dropna()
        known_df = materialize(
            union_by_name([known_df, inferred_df])
            .groupBy("instance")
            .agg(F.max("score").alias("score")),
            "known",
        )
        untrusted_edges = materialize_with_count(
            edges_df.where(F.col("confidence").isNull()).drop("confidence"),
            "pattern-graph",
        )
    return known_df


def _find_spans_by_row(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``key`` and PII ``spans`` of every input row."""
    doc_mentions_df = materialize(
        docs.select(row_key(), _extract_mentions(text_or_empty()).alias("mentions")),
        "mentions",
    )
    mentions_df = doc_mentions_df.select("key", F.inline("mentions"))
    is_seed = F.col("kind") != DISCOVERED_KIND
    known_df = _expand_seed_instances(
        _build_pattern_graph(docs, mentions_df, config),
        mentions_df.where(is_seed),
        config,
    )
    confirmed_df = salted_join(
        mentions_df.where(~is_seed), known_df, ["instance"], ["key"]
    )
    discovered_df = confirmed_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("discovered")
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda m: m["kind"] != DISCOVERED_KIND),
        lambda m: span(m, m["kind"]),
    )
    spans = sort_spans(
        F.concat(seed_spans, F.coalesce("discovered", F.array())), _ALL_KINDS
    )
    return shuffle_join(doc_mentions_df, discovered_df, ["key"], "left").select(
        "key", spans.alias("spans")
    )


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by position.

    Spans cover both seeds and discovered identifiers (kind ``identifier``). A discovered identifier is flagged
    wherever it occurs, even without a trusted pattern. Seeds of different kinds may overlap. Null and empty texts
    have no spans. Duplicate rows get the same spans and do not increase a pattern's support, which counts distinct
    identifiers. Empty input returns no rows.
    """
    return _find_spans_by_row(docs, config).select("key.doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and columns. Null texts stay null."""
    flagged_df = _find_spans_by_row(docs, config).where(F.size("spans") > 0).distinct()
    spans_df, metrics = materialize_with_metrics(
        flagged_df, "personal-spans", size=F.sum(1 + F.size("spans"))
    )
    joined_df = join_results(
        docs.select(row_key(), document_struct()),
        spans_df,
        metrics["size"] or 0,
        "left",
    )
    redacted = F.col("document").withField(
        "text", mask_spans(F.col("document.text"), F.col("spans"))
    )
    return joined_df.select(redacted.alias("document")).select("document.*")
