"""Score document quality with weak supervision (Ratner et al., "Data programming", 2016).

Heuristic rules (labelling functions) vote for or against a document, or abstain. Each rule's accuracy is
estimated without labels from agreement between rules across the corpus, and the weighted votes are combined into
one probability. This makes the filter robust to a false positive from a single rule.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns
from inkledger.functions.numbers import safe_divide
from inkledger.llm.arrays import let
from inkledger.llm.corpus import WORD_PATTERN, text_or_empty
from inkledger.sources.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Fitting collects one row per vote combination to the driver, so this caps it at 3 ** 12 rows for any corpus.
MAX_RULES = 12

# Each rule has a prior accuracy of 0.7, weighted as 10 votes. Estimates are clamped to be no worse than chance.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
_ACCURACY_RANGE = (0.5, 0.99)
_CLASS_PRIOR_RANGE = (0.1, 0.9)
_TOLERANCE, _MAX_STEPS = 1e-7, 100_000


def _all_windows_distinct(words: Column) -> Column:
    """Check whether all word windows have distinct hashes, a cheap way to rule out repeated n-grams."""

    def merge_adjacent_windows(hashes: Column, width: int) -> Column:
        count = F.size(hashes) - width
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, width + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(
            hashes,
            lambda previous_hashes: merge_adjacent_windows(previous_hashes, 2**level),
        )
    return let(
        hashes, lambda windows: F.size(F.array_distinct(windows)) == F.size(windows)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any ``REPEAT_WINDOW``-word n-gram that occurs more than once in the text."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                F.get(sorted_ngrams, i - 1)["phrase"],
                F.get(sorted_ngrams, i + 1)["phrase"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram)
    )
    has_no_repeats = (F.size(words) <= REPEAT_WINDOW) | _all_windows_distinct(words)
    return F.when(has_no_repeats, 0).otherwise(
        let(let(ngrams, find_repeated_starts), count_covered_words)
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules. All counts are 0 for a null or empty text."""
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def compute_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
            "n_letterless_words": count_matches(
                r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"
            ),
            "n_short_words": count_matches(r"\x20\p{Ll}{1,3}+(?=\x20)"),
            "n_capital_runs": count_matches(r"\p{Lu}\p{Lu}++"),
            "n_mark_runs": count_matches(r"[!-/:-@][!-/:-@]++"),
            "n_sentences": count_matches(r"[.!?](?<=\p{L}.)(?!\S)"),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *alias_columns({name: stat.cast("long") for name, stat in stats.items()})
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats_struct = let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_stats(words, lines)),
    )
    return docs.select("doc_id", F.inline(F.array(stats_struct)))


def vote(bad: Column, good: Column | None = None) -> Column:
    """Return ``BAD`` if ``bad`` holds, else ``GOOD`` if ``good`` holds, else ``ABSTAIN``. Nulls count as false."""
    bad_vote = F.when(bad, BAD)
    return (bad_vote if good is None else bad_vote.when(good, GOOD)).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return the default rules over :func:`text_statistics`, intended for prose in space-delimited languages."""

    def per_word(count_col: str) -> Column:
        return safe_divide(count_col, "n_words")

    non_letter_ratio = safe_divide("n_non_letters", "word_chars")
    short_word_ratio = per_word("n_short_words")
    sentence_ratio = per_word("n_sentences")
    return {
        "letters": vote(non_letter_ratio > 0.25, good=non_letter_ratio < 0.1),
        "function_words": vote(
            short_word_ratio < 0.03, good=short_word_ratio.between(0.15, 0.7)
        ),
        "sentences": vote(
            sentence_ratio < 0.005, good=sentence_ratio.between(0.02, 0.3)
        ),
        "symbols": vote(per_word("n_symbols") > 0.1),
        "letterless_words": vote(per_word("n_letterless_words") > 0.2),
        "capitals": vote(per_word("n_capital_runs") > 0.3),
        "mark_runs": vote(per_word("n_mark_runs") > 0.2),
        "word_length": vote(~per_word("word_chars").between(3, 10)),
        "repeated_lines": vote(safe_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(per_word("n_repeat_words") > 0.2),
        "stutter": vote(per_word("n_stutters") > 0.2),
    }


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _clamp(value: float, low: float, high: float) -> float:
    return min(max(value, low), high)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents (``balance``) and each rule's accuracy when it does not abstain."""

    balance: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the log odds that a document is good, given a sequence of votes or an array column of votes."""
        return sum(
            (votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)),
            _logit(self.balance),
        )


def _em_step(
    model: LabelModel, vote_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one expectation-maximisation (EM) iteration and return the updated model."""
    expected_good = {
        votes: count / (1 + math.exp(-model.log_odds(votes)))
        for votes, count in vote_counts.items()
    }

    def estimate_accuracy(rule_index: int) -> float:
        non_abstaining = [
            votes for votes in vote_counts if votes[rule_index] != ABSTAIN
        ]
        expected_correct = sum(
            (
                expected_good[votes]
                if votes[rule_index] == GOOD
                else vote_counts[votes] - expected_good[votes]
            )
            for votes in non_abstaining
        )
        total_votes = sum(vote_counts[votes] for votes in non_abstaining)
        return _clamp(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES)
            / (total_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )

    class_prior = _clamp(
        (sum(expected_good.values()) + 1) / (sum(vote_counts.values()) + 2),
        *_CLASS_PRIOR_RANGE,
    )
    return LabelModel(
        class_prior, tuple(map(estimate_accuracy, range(len(model.accuracies))))
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the class prior and rule accuracies from the ``votes`` array column using EM."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed, not {n_rules}")
    vote_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * n_rules)
    for _ in range(_MAX_STEPS):
        previous = model
        model = _em_step(model, vote_counts)
        if (
            math.dist(
                (previous.balance, *previous.accuracies),
                (model.balance, *model.accuracies),
            )
            < _TOLERANCE
        ):
            return model
    raise ArithmeticError(f"the rules' accuracies did not settle in {_MAX_STEPS} steps")


def assess_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's :func:`text_statistics`, rule ``votes``, ``quality`` probability and ``kept`` flag.

    ``base_failed`` flags texts that are too short to assess or too repetitive, including null and empty texts.
    These are never kept. Any other text is kept if its ``quality`` is at least ``min_quality``. Duplicate rows
    get the same result, and each contributes to the model fit. Empty input returns no rows.
    """
    rules = prose_rules() if rules is None else rules
    votes_df = materialize(text_statistics(docs), "text-statistics").withColumn(
        "votes", F.array(*rules.values())
    )
    model = fit_label_model(votes_df, len(rules))
    quality = 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    is_kept = ~base_failed & (quality >= min_quality)
    return votes_df.withColumns(
        {"quality": quality, "base_failed": base_failed, "kept": is_kept}
    )
