"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "block",
    "kept",
    "size",
    "start",
    "carried",
    "score",
    "ids",
    "odd.`name",
]

_SYLLABLES = [
    "an",
    "ber",
    "ché",
    "do",
    "eß",
    "fi",
    "Go",
    "hu",
    "ño",
    "ka",
    "語",
    "mi",
    "tion",
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "is", "with"]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        parts.append(rng.choice(_STOP_WORDS) if rng.random() < 0.25 else word)
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0])
    return "".join(parts).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus_with_duplicates(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows: exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    base_texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(12)]
    shared_passage = generate_text(rng, 70)
    shared_line = generate_text(rng, 8)
    texts = [
        *base_texts,
        *base_texts[:3],
        *[base_texts[3]] * 25,
        generate_text(rng, 12_000) + " " + base_texts[5],
    ]
    texts += [
        replace_random_words(rng, base_texts[4], rng.randint(1, 6)) for _ in range(40)
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 9))
        for base_text in base_texts * 2
    ]
    texts += [
        f"{generate_text(rng, 30)} {shared_passage}\t{generate_text(rng, 9)}"
        for _ in range(20)
    ]
    texts += [f"{shared_line}\n{generate_text(rng, 20)}" for _ in range(30)]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE",
        "a b c",
        "a  b\nc",
        "a b c\x00",
    ]
    texts += [
        "a" * 700,
        "a" * 60,
        "ab" * 300,
        "é" * 90,
        "x" + "é" * 40,
        "la " * 200,
        "la " * 55,
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 90, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 80)
    return [
        *rows,
        *[(5000, duplicate_text)] * 12,
        (5000, base_texts[6]),
        (None, base_texts[7]),
        (None, None),
        rows[0],
    ]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def check_same_rows(actual, expected) -> bool:
    """Assert that both inputs contain the same rows, ignoring order, and return True."""
    actual, expected = (
        sorted(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert actual == expected
    return True
