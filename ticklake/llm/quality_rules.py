"""Heuristic quality rules, combined by a weak-supervision label model that learns their weights.

No labels are needed. As in Ratner et al., "Data Programming" (2016), each rule is a labelling
function with an unknown accuracy, and expectation-maximisation finds the accuracies that best
explain the agreement between rules. All per-document processing uses built-in Spark functions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.once import with_pushdown_barrier
from ticklake.llm.frames import CARRIED_COLUMN, carried, let, store


@dataclass(frozen=True)
class Rule:
    """SQL predicates over :func:`compute_text_statistics`. The rule abstains if neither holds."""

    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for a bad document, 1 for a good one, or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = {
    "length": Rule("n_words < 50"),
    "word_length": Rule("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "capitals": Rule("n_capitals > 0.3 * word_chars"),
    "non_letters": Rule("n_non_letters > 0.12 * word_chars"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "repeated_words": Rule("n_repeat_words > 0.3 * n_words"),
    "function_words": Rule(
        "n_function_words < 0.02 * n_words", "n_function_words > 0.06 * n_words"
    ),
    "sentences": Rule("n_sentences < 0.005 * n_words", "n_sentences > 0.02 * n_words"),
}

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist"),
    *("de", "la", "le", "les", "et", "des", "un", "une", "du"),
    *("el", "que", "y", "en", "los", "del", "se", "las"),
)

# Capped because n rules produce up to 3**n vote patterns, which are collected to the driver.
_MAX_RULES = 12
_POSITION_BITS = 31


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on (vote pattern, document count) pairs.

        Each estimate is smoothed with pseudo-counts of eight successes in ten trials. Accuracies
        are clipped to at least 0.5, which makes the good and bad classes identifiable.
        """
        model = cls(0.8, (0.8,) * n_rules)
        for _ in range(500):
            n_good, n_correct, n_votes = 8.0, [8.0] * n_rules, [10.0] * n_rules
            for votes, count in pattern_counts:
                p_good = 1 / (1 + math.exp(-model.log_odds(votes)))
                n_good += count * p_good
                for i, vote in enumerate(votes):
                    n_votes[i] += count * abs(vote)
                    n_correct[i] += (
                        count * abs(vote) * (p_good if vote > 0 else 1 - p_good)
                    )
            accuracies = tuple(
                min(max(k / n, 0.5), 0.999) for k, n in zip(n_correct, n_votes)
            )
            previous = model
            model = cls(n_good / (10 + sum(n for _, n in pattern_counts)), accuracies)
            prior_delta = abs(previous.good_share - model.good_share)
            if prior_delta + math.dist(previous.accuracies, accuracies) < 1e-8:
                break
        return model

    def log_odds(self, votes):
        """Return the log-odds that a document is good, given a list or array column of votes."""
        weighted_votes = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes) + _logit(self.good_share)


def compute_text_statistics(
    docs: DataFrame,
    function_words: Sequence[str] = FUNCTION_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id`` and these counts over each full text, splitting words on ASCII whitespace.

    ``n_words``, ``word_chars``    words, and code points in words
    ``n_symbols``                  characters in ``#*$%&|<>``
    ``n_capitals``                 uppercase letters
    ``n_non_letters``              non-letter characters in words
    ``n_lines``, ``n_dup_lines``   non-blank lines, and duplicates of an earlier line
    ``n_repeat_words``             words covered by a word trigram that occurs more than once
    ``n_function_words``           words that exactly match one of ``function_words``
    ``n_sentences``                sentence boundaries between a lowercase and an uppercase letter
    """
    passthrough_cols = [CARRIED_COLUMN] if carry else []
    text = F.coalesce(F.col("text"), F.lit(""))
    parsed_cols = {
        "words": F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0),
        "lines": F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
        "n_sentences": F.regexp_count(text, F.lit(r"[.?!](?<=\p{Ll}.)\s+\p{Lu}")),
        # Typical text is mostly lowercase and whitespace; stripping both makes later counts cheap.
        "unusual": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""),
    }
    parsed_docs = docs.select(
        "doc_id", *carried(carry), with_pushdown_barrier(parsed_cols)
    )

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"{char_class}+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
        "n_function_words": F.size(
            F.filter("words", lambda word: word.isin(*function_words))
        ),
        "n_sentences": F.col("n_sentences"),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return parsed_docs.select("doc_id", *count_cols, *passthrough_cols)


def classify_by_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    threshold: float = 0.5,
    *,
    function_words: Sequence[str] = FUNCTION_WORDS,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, LabelModel]:
    """Classify each document and return the results with the label model fitted on all votes.

    The results contain the :func:`compute_text_statistics` columns, ``votes`` in ``rules`` order,
    the posterior ``quality``, ``base_failed`` (under 50 words, or over half of them repeated), and
    ``kept`` (not ``base_failed`` and quality of at least ``threshold``). A document that fails one
    rule can still be kept if more accurate rules outweigh it. The ``carry`` columns are passed
    through in a ``carried`` struct.

    A null text has no words and is not kept. Rows with null or duplicate ids are classified
    normally. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Give from 1 to {_MAX_RULES} rules")
    stats_df = store(
        compute_text_statistics(docs, function_words, carry), "text-statistics"
    )
    votes_df = stats_df.withColumn(
        "votes", F.array(*(rule.vote() for rule in rules.values()))
    )
    model = LabelModel.fit(
        sorted(votes_df.groupBy("votes").count().collect()), len(rules)
    )

    quality = 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    result_cols = {
        "quality": quality,
        "base_failed": failed,
        "kept": ~failed & (quality >= threshold),
    }
    return votes_df.withColumns(result_cols), model


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated word trigrams.

    Trigram hashes, with the position packed into the low bits, are sorted to find candidate
    duplicates, so only those few need an exact string comparison.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def make_key(word: Column, position: Column) -> Column:
        trigram_hash = F.xxhash64(
            word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(position)

    def lookup_trigram(key: Column) -> Column:
        position = key.bitwiseAND(position_mask).cast("int")
        trigram = F.array_join(F.slice(words, position + 1, 3), " ")
        return F.struct(trigram.alias("run"), position.alias("place"))

    def find_duplicates(items: Column, key) -> Column:
        def filter_sorted(sorted_items: Column) -> Column:
            def is_duplicate(item: Column, i: Column) -> Column:
                return key(item).isin(
                    key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
                )

            return F.filter(sorted_items, is_duplicate)

        return let(F.sort_array(items), filter_sorted)

    def expand_positions(starts: Column) -> Column:
        return F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )

    keys = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), make_key
    )
    candidates = find_duplicates(keys, lambda key: F.shiftright(key, _POSITION_BITS))
    duplicates = find_duplicates(
        F.transform(candidates, lookup_trigram), lambda item: item["run"]
    )
    return F.size(F.array_distinct(expand_positions(duplicates["place"])))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
