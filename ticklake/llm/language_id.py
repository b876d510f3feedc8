"""Language identification for web pages, combining text, markup and URL signals."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.once import with_pushdown_barrier
from ticklake.llm.addresses import extract_domain, extract_host, extract_tld
from ticklake.llm.frames import let, store, with_group_totals
from ticklake.llm.kernels.arrays import rebatch_by_bytes, flatten_bytes, to_list_array

UNDETERMINED = "und"

# Country-code TLDs, keyed by their dominant language.
COUNTRY_SUFFIXES = {
    "ar": ["ae", "eg", "sa"],
    "de": ["at", "ch", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "vi": ["vn"],
    "zh": ["cn", "tw"],
}

_BUCKET_BITS = 16
_NGRAM_BYTES = 3
_BATCH_BYTES = 1 << 20
_MAX_LANGUAGES = 256
_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS)).lower()
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_LANGUAGE_DECLARATION_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed byte trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit the model on trigram counts from all rows with non-null ``lang`` and ``text``.

        The model is broadcast, so more than 256 distinct languages raise a ``ValueError``.
        """
        labelled = docs.select(
            F.lower("lang").alias("lang"), F.col("text").cast("binary")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket long, n long"
        )
        counts = store(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
            "trigrams",
        )
        language_rows = counts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
        if len(language_rows) > _MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]
        counts_table = counts.toArrow()
        count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
        language_idx = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
        count_matrix[language_idx, counts_table["bucket"].to_numpy()] = counts_table[
            "n"
        ].to_numpy()
        # Smooth with the same floor for every language so unseen trigrams do not bias the scores.
        frequencies = count_matrix / np.maximum(
            count_matrix.sum(axis=1, keepdims=True), 1
        )
        return cls(
            languages,
            np.log(0.99 * frequencies + 0.01 / count_matrix.shape[1]).astype(
                np.float32
            ),
        )

    def score(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram count per text and a text-by-language log-likelihood matrix."""
        buckets, offsets = _hash_trigrams(texts)
        counts = np.diff(offsets)
        log_likelihoods = [
            np.add.reduceat(np.append(log_probs[buckets], 0), offsets[:-1])
            for log_probs in self.log_probabilities
        ]
        # Trigrams overlap, so each byte has been counted three times.
        return (
            counts,
            np.column_stack(log_likelihoods) * (counts > 0)[:, None] / _NGRAM_BYTES,
        )


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    prior_strength: float = 5.0,
    country_share: float = 0.7,
) -> DataFrame:
    """Predict the most probable language for each row of ``page_id``, ``url`` and ``html``.

    The posterior is the product of three factors:

    - the likelihood of the full visible text under ``model``;
    - the likelihood of the language declared in the markup, with declaration accuracy estimated
      from the input pages;
    - a leave-one-out prior from the text of the host's other pages. It is shrunk hierarchically
      (host to domain, domain to TLD, TLD to corpus) with a pseudo-count of ``prior_strength`` pages
      per level. A country-code TLD starts with weight ``country_share`` on its dominant language.

    Returns ``page_id``, ``host``, ``declared``, ``text_language``, ``language`` and
    ``confidence``. Ties are broken alphabetically. Missing signals are skipped: a page that is null
    or has no words gets a null ``text_language``, and unknown declared languages and unparseable
    URLs are ignored. With no signal at all, the language is ``und`` and the confidence is null.
    Duplicate rows are counted and returned individually. Other columns are ignored, and empty
    input produces empty output.
    """
    languages = F.lit(model.languages)
    n_languages = len(model.languages)
    signals = store(_extract_language_signals(pages, model), "language-evidence")
    declared_pos = F.array_position(languages, F.col("declared")).cast("int")
    is_verifiable = (declared_pos > 0) & F.col("has_text")
    *vote_totals, n_declared, n_correct = signals.agg(
        *(F.sum(F.col("votes")[i]) for i in range(n_languages)),
        F.count_if(is_verifiable),
        F.sum(F.when(is_verifiable, F.get("votes", declared_pos - 1))),
    ).first()
    vote_totals = np.array([total or 0 for total in vote_totals]) + 1
    # Smooth with pseudo-counts of nine correct declarations out of ten.
    declared_accuracy = max(((n_correct or 0) + 9) / (n_declared + 10), 1 / n_languages)

    tld_matches = [
        F.col("suffix").isin(COUNTRY_SUFFIXES.get(lang, [])) for lang in model.languages
    ]
    boost = country_share / (1 - country_share)
    corpus_prior = vote_totals / vote_totals.sum()
    prior_weights = (
        F.when(is_match, boost).otherwise(0) + p
        for is_match, p in zip(tld_matches, corpus_prior)
    )
    signals = signals.withColumn("prior", _normalize(F.array(*prior_weights)))
    for level in ("suffix", "domain", "host"):
        signals = store(
            _refine_prior(signals, level, n_languages, prior_strength),
            "language-priors",
        )

    def log_posterior(text_score: Column, i: Column) -> Column:
        error_prob = (1.001 - declared_accuracy) / max(n_languages - 1, 1)
        declared_prob = F.when(declared_pos == i + 1, declared_accuracy).otherwise(
            error_prob
        )
        return (
            text_score
            + F.log(F.get("prior", i))
            + F.when(declared_pos > 0, F.log(declared_prob)).otherwise(0)
        )

    posterior = _softmax(F.transform("likelihoods", log_posterior))
    has_signal = F.col("has_text") | F.isnotnull("host") | (declared_pos > 0)
    return signals.select("*", with_pushdown_barrier({"posterior": posterior})).select(
        "page_id",
        "host",
        "declared",
        F.when(F.col("has_text"), _argmax_language(languages, "likelihoods")).alias(
            "text_language"
        ),
        F.when(has_signal, _argmax_language(languages, "posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(has_signal, F.array_max("posterior")).alias("confidence"),
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract per-page signals. ``votes`` holds the language probabilities from the text alone."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )
    html = F.make_valid_utf8("html")
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    declared = F.coalesce(*declarations)
    parsed_pages = pages.select(
        F.col("page_id").cast("long"),
        extract_host(F.make_valid_utf8("url")).alias("host"),
        F.lower(declared).alias("declared"),
        F.regexp_replace(html, _MARKUP_PATTERN, " ").cast("binary").alias("text"),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            counts, scores = LanguageModel(*broadcast_model.value).score(batch["text"])
            likelihoods = to_list_array(
                scores.ravel(), np.full(len(batch), scores.shape[1])
            )
            batch = batch.drop_columns("text").append_column(
                "has_text", pa.array(counts > 0)
            )
            yield from batch.append_column("likelihoods", likelihoods).to_batches()

    schema = f"{parsed_pages.drop('text').schema.toDDL()}, has_text boolean, likelihoods array<double>"
    votes = F.transform(
        _softmax(F.col("likelihoods")), lambda p: p * F.col("has_text").cast("int")
    )
    host = F.col("host")
    return parsed_pages.mapInArrow(score_batches, schema).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "votes": votes,
            "domain": extract_domain(host),
            "suffix": extract_tld(host),
        }
    )


def _refine_prior(
    pages: DataFrame, level: str, n_languages: int, prior_strength: float
) -> DataFrame:
    """Update each page's ``prior`` with the leave-one-out vote totals of its ``level`` group."""
    totals = {f"total{i}": F.col("votes")[i] for i in range(n_languages)}
    other_votes = F.zip_with(
        F.array(*totals), "votes", lambda total, vote: F.abs(total - vote)
    )
    updated = _normalize(
        F.zip_with(
            other_votes, "prior", lambda votes, prior: votes + prior_strength * prior
        )
    )
    prior = F.when(F.isnotnull(level), updated).otherwise(F.col("prior"))
    with_totals = with_group_totals(pages, [level], F.col("row"), totals)
    return with_totals.withColumn("prior", prior).drop(*totals)


def _hash_trigrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram centred on a letter, and per-text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(b"", texts.fill_null(b""), b"", b" ")
    )
    letters = np.frombuffer(
        data.tobytes().translate(_LETTERS_ONLY_TABLE) + b" " * 4, np.uint8
    )
    starts = np.flatnonzero(letters[1:] != ord(" "))
    trigrams = np.ndarray(len(data), "<u4", letters, strides=1)[starts] & 0xFFFFFF
    return trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS, np.searchsorted(
        starts, offsets
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        for language in batch["lang"].unique().to_pylist():
            buckets, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            bucket_counts = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
            counts[language] = counts.get(language, 0) + bucket_counts
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda v_max: F.transform(values, lambda v: F.exp(v - v_max)),
        )

    return _normalize(let(logits, shifted_exp))


def _argmax_language(languages: Column, scores_col: str) -> Column:
    return F.element_at(
        languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
    )
