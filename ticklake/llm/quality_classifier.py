"""Document quality scoring with a text classifier and hierarchical empirical Bayes site priors."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ticklake.llm.blocks import unique_per_document_mask
from ticklake.llm.frames import (
    CARRIED_COLUMN,
    carried,
    select_id_and_text,
    store,
    with_group_totals,
)
from ticklake.llm.kernels.arrays import (
    rebatch_by_bytes,
    to_list_array,
    sizes_to_segment_ids,
    segment_sums,
    run_start_mask,
)
from ticklake.llm.kernels.words import TokenizedTexts

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+<=>@\\^_`|~[]{}",
    b"\n",
]
_NUM_FEATURES = len(_BYTE_CLASSES) + 6
_BATCH_BYTES = 1 << 20
_RIDGE_PENALTY = 1.0
_PRIOR_STRENGTH_RANGE = (2.0, 10_000.0)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    *,
    training_rows: int = 100_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Estimate the probability that each document is high quality, given its text and site.

    1. A logistic regression on surface features of the full text produces ``text_quality``. It is
       fitted on a hash-based sample of at most ``training_rows`` documents that appear in
       ``labels`` (``doc_id``, ``quality`` of 0 or 1).
    2. ``host_quality`` is the leave-one-out posterior mean for the ``host``, using a Beta prior
       centred on the corpus mean. ``path_quality`` is the same for the ``path`` within the host,
       centred on the host's value. Prior strengths are estimated from the between-group variance at
       each level, so small groups shrink towards their parent and large ones follow their own data.
    3. ``quality`` adjusts the text score by replacing the corpus prior odds with the path's odds.
       ``kept`` is true if it is at least ``threshold``.

    Returns these columns and ``doc_id`` for each input row, plus the ``carry`` columns in a
    ``carried`` struct. :mod:`ticklake.llm.addresses` extracts ``host`` and ``path`` from URLs.

    A text that is null or has no words gets quality 0 and is excluded from site statistics. A null
    host or path falls back to its parent level. Null labels are dropped and conflicting labels are
    averaged; with no labels, every text scores 0.5. Duplicate rows are counted and returned
    individually. Other columns are ignored, and empty input produces empty output.
    """
    site_cols = host.cast("string").alias("host"), path.cast("string").alias("path")
    input_df = select_id_and_text(docs, *site_cols, *carried(carry))
    schema = input_df.drop("text").schema.add("features", ArrayType(DoubleType()))
    features_df = input_df.mapInArrow(_extract_features, schema)
    features_df = features_df.withColumn("row", F.monotonically_increasing_id())
    features_df = store(features_df, "quality-features")

    bias, *weights = _fit_logistic_regression(features_df, labels, training_rows)
    logit = sum(
        (F.col("features")[i] * weight for i, weight in enumerate(weights)), F.lit(bias)
    )
    scored = features_df.select("row", "doc_id", "host", "path", logit.alias("logit"))
    scored = scored.withColumn("text_quality", _sigmoid(F.col("logit")))

    mean, host_strength, path_strength = _estimate_prior_parameters(scored)
    scored = store(
        _with_posterior(scored, ["host"], F.lit(mean), host_strength), "host-quality"
    )
    scored = _with_posterior(
        scored, ["host", "path"], F.col("host_quality"), path_strength
    )
    odds_ratio = (
        F.col("path_quality") / (1 - F.col("path_quality")) * ((1 - mean) / mean)
    )
    quality = F.coalesce(_sigmoid(F.col("logit") + F.log(odds_ratio)), F.lit(0.0))
    classified = scored.select(
        "row",
        "doc_id",
        F.coalesce("text_quality", F.lit(0.0)).alias("text_quality"),
        "host_quality",
        "path_quality",
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )
    return (
        classified.join(features_df.select("row", CARRIED_COLUMN), "row")
        if carry
        else classified
    ).drop("row")


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its feature vector, or null if the text has no words."""
    class_lookup = np.zeros(256, np.int64)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        words, n_classes = TokenizedTexts(batch["text"]), len(_BYTE_CLASSES) + 1
        text_sizes, word_lengths = np.diff(words.origins), words.ends - words.starts
        bins = (
            np.repeat(n_classes * np.arange(len(batch)), text_sizes)
            + class_lookup[words.data]
        )
        byte_counts = np.bincount(bins, minlength=n_classes * len(batch)).reshape(
            -1, n_classes
        )[:, 1:]

        hashes = words.hashes()
        doc_idx = sizes_to_segment_ids(words.counts)
        bigram_hashes = hashes * 3 + np.roll(hashes, 1) * ~run_start_mask(doc_idx)
        repeat_masks = [
            ~run_start_mask(hashes, doc_idx),
            ~unique_per_document_mask(bigram_hashes, doc_idx),
        ]
        word_counts = [
            segment_sums(mask, words.offsets)
            for mask in [*repeat_masks, word_lengths <= 3]
        ]
        word_counts += [
            segment_sums(values, words.offsets)
            for values in [word_lengths > 20, word_lengths]
        ]
        n_words = np.maximum(words.counts, 1)[:, None]
        ratios = np.hstack(
            [byte_counts / text_sizes[:, None], np.column_stack(word_counts) / n_words]
        )
        feature_matrix = np.hstack([np.sqrt(np.log1p(ratios)), np.log(n_words)])

        features = to_list_array(
            feature_matrix.ravel(), np.full(len(batch), _NUM_FEATURES)
        )
        features = features.take(
            pa.array(np.arange(len(batch)), mask=words.counts == 0)
        )
        yield from batch.drop_columns("text").append_column(
            "features", features
        ).to_batches()


def _fit_logistic_regression(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> list[float]:
    """Fit an L2-regularized logistic regression by Newton's method; return the bias and weights."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    targets = valid_labels.groupBy("doc_id").agg(
        F.avg((F.col("quality") > 0).cast("int")).alias("target")
    )
    examples = features_df.select("doc_id", "features").dropna().join(targets, "doc_id")
    # Downsample by hash first; otherwise every partition would send a full sample to be merged.
    fraction = 1.1 * (max_rows + 100) / max(examples.count(), 1)
    sample_key = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 40)) / (1 << 40)
    candidates = store(
        examples.withColumn("draw", sample_key).filter(F.col("draw") < fraction),
        "examples",
    )
    sample = candidates.orderBy("draw", "doc_id").limit(max_rows).toArrow()
    if not len(sample):
        return [0.0] * (_NUM_FEATURES + 1)

    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design_matrix = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(_NUM_FEATURES + 1)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        gradient = (
            design_matrix.T @ (predicted - sample["target"].to_numpy())
            + _RIDGE_PENALTY * weights
        )
        hessian = (design_matrix.T * (predicted * (1 - predicted))) @ design_matrix
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return [
        float(weights[0] - weights[1:] @ (mean / scale)),
        *(weights[1:] / scale).tolist(),
    ]


def _estimate_prior_parameters(scored: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, as document pseudo-counts.

    The variances between hosts and between paths within a host come from a nested ANOVA.
    """
    score = F.col("text_quality")
    path_stats = scored.filter(score.isNotNull()).groupBy("host", "path")
    # Per-group count (n), sum (s) and sum of squares (q).
    path_stats = path_stats.agg(
        *(F.sum(score**power).alias(name) for power, name in enumerate("nsq"))
    )
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in "nsq"),
        F.count("*").alias("paths"),
        F.expr("sum(s * s / n)").alias("path_squares"),
        F.expr("sum(n * n)").alias("path_pairs"),
    )
    terms = ["n", "s", "q", "1", "paths", "s * s / n", "path_squares"]
    terms += ["n * n", "path_pairs", "path_pairs / n"]
    totals = host_stats.agg(*(F.expr(f"sum({term})") for term in terms)).first()
    if not totals[0]:
        return 0.5, _PRIOR_STRENGTH_RANGE[1], _PRIOR_STRENGTH_RANGE[1]
    n, total, sum_squares, n_hosts, n_paths, host_squares, path_squares = totals[:7]
    host_pairs, path_pairs, nested_pairs = totals[7:]

    def clamped_ratio(numerator: float, denominator: float) -> float:
        return max(numerator / denominator, 0) if denominator > 1e-6 else 0

    within_var = clamped_ratio(sum_squares - path_squares, n - n_paths)
    path_var = clamped_ratio(
        path_squares - host_squares - (n_paths - n_hosts) * within_var, n - nested_pairs
    )
    explained = (n_hosts - 1) * within_var + (nested_pairs - path_pairs / n) * path_var
    host_var = clamped_ratio(
        host_squares - total**2 / n - explained, n - host_pairs / n
    )
    mean = (total + 0.5) / (n + 1)

    def estimate_strength(total_var: float, group_var: float) -> float:
        return float(
            np.clip(
                total_var / group_var - 1 if group_var else math.inf,
                *_PRIOR_STRENGTH_RANGE,
            )
        )

    bernoulli_var = mean * (1 - mean)
    return (
        mean,
        estimate_strength(bernoulli_var, host_var),
        estimate_strength(bernoulli_var - host_var, path_var),
    )


def _with_posterior(
    scored: DataFrame, keys: list[str], prior_mean: Column, prior_strength: float
) -> DataFrame:
    """Add the leave-one-out posterior mean quality of each document's group."""
    has_score = F.isnotnull("text_quality").cast("long")
    score = F.coalesce("text_quality", F.lit(0.0))
    with_totals = with_group_totals(
        scored, keys, F.col("row"), {"members": has_score, "total": score}
    )
    other_total = F.greatest(F.col("total") - score, F.lit(0.0))
    posterior = (other_total + prior_strength * prior_mean) / (
        F.col("members") - has_score + prior_strength
    )
    posterior = F.least(F.greatest(posterior, F.lit(1e-6)), F.lit(1 - 1e-6))
    has_keys = F.isnotnull(F.concat(*keys))
    quality = F.when(has_keys, posterior).otherwise(prior_mean)
    return with_totals.withColumn(f"{keys[-1]}_quality", quality).drop(
        "members", "total"
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
