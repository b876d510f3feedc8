"""Pure Python reference implementations of the corpus operators."""

import itertools
import math
import re


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i
        for i, (a, b) in enumerate(itertools.pairwise([False, *flags, False]))
        if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def flag_repeated_units(rows, length: int) -> list[list[bool]]:
    """For each ``(doc_id, units)`` row, flag units in windows that also occur under a lower ID."""
    min_rank_by_window = {}
    for doc_id, units in rows:
        for start in range(len(units) - length + 1):
            window = units[start : start + length]
            min_rank_by_window[window] = min(
                min_rank_by_window.get(window, math.inf), rank(doc_id)
            )
    result = []
    for doc_id, units in rows:
        flags = [False] * len(units)
        for start in range(len(units) - length + 1):
            if min_rank_by_window[units[start : start + length]] < rank(doc_id):
                flags[start : start + length] = [True] * length
        result.append(flags)
    return result


def shingle_set(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    if len(words) < shingle_size:
        return {tuple(words)} if words else set()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(len(words) - shingle_size + 1)
    }


def find_similar_groups(rows, threshold_pct: int, shingle_size: int) -> list[tuple]:
    """Return each row's ID, shingle count and lowest connected ID, using all-pairs Jaccard."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[member][0] for member in members), key=rank) for members in components
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def plain_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_benchmark_hits(
    texts, items, length: int
) -> list[tuple[list[bool], list[str]]]:
    """Return per-word contamination flags and the matching benchmark item IDs for each text."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - length + 1, bool(words))):
            ids_by_ngram.setdefault(words[start : start + length], set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in ids_by_ngram}
    result = []
    for words in map(plain_words, texts):
        flags, matched_ids = [False] * len(words), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(words[start : start + size]):
                    flags[start : start + size] = [True] * size
                    matched_ids |= item_ids
        result.append(
            (flags, sorted(str(matched_id) for matched_id in matched_ids - {None}))
        )
    return result
