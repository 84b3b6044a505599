"""Bayesian language identification for web pages from their text, declared language and host.

    P(language | page) ~ P(text | language) * P(declared language | language) * P(language | host)

The text likelihood comes from a byte n-gram model. The other factors are estimated from the input
pages by summing text-only posteriors per group. A declared language is therefore weighted by its
observed accuracy, and the prior of a host with few pages backs off to its domain, its TLD and the
global distribution. Each page is excluded from its own group estimates (leave-one-out).
"""

import html
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    col,
    count,
    element_at,
    exp,
    expr,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from mainsight.llm.batches import (
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    prepare_workers,
    to_python_strings,
    sanitize_text,
    with_kernel_columns,
)
from mainsight.llm.expressions import let
from mainsight.llm.urls import extract_host
from mainsight.operators.joins import Lookup
from mainsight.sources.workspace import snapshot

UNDETERMINED_LANGUAGE = "und"

# Each language adds half a megabyte to the broadcast model.
MAX_LANGUAGES = 256

# Country-code TLDs with one dominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_GRAM_BYTES, _BUCKET_BITS = 4, 17
_HOST_LEVELS = ("suffix", "domain", "host")

# Prior confidence in a declared language and in a TLD, before any pages are observed.
_TRUST_DECLARED, _TRUST_SUFFIX = 0.9, 0.7

# Matches HTML comments, non-content elements, and then any remaining tag.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*>"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""

# The registrable domain: two labels, or three under suffixes such as `co.uk`.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte n-grams, with one row per entry in `languages`."""

    languages: Sequence[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Each byte occurs in several overlapping n-grams, so sums are divided by the n-gram length.
        """
        buckets, offsets = _hash_ngrams(texts)
        sums = [
            np.add.reduceat(row[buckets], offsets[:-1], dtype=float)
            for row in self.log_chances
        ]
        has_text = np.asarray(pc.not_equal(pc.utf8_trim_whitespace(texts), ""))
        return np.stack(sums, axis=1) * has_text[:, None] / _GRAM_BYTES


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit an n-gram model on documents with a `lang` label. With no labels, it predicts `und`."""
    prepare_workers(docs.sparkSession)
    labelled_docs = docs.where("lang != ''").select(
        "lang", sanitize_text("text").alias("text")
    )
    languages = sorted(
        lang
        for (lang,) in labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    shape = (max(len(languages), 1), 1 << _BUCKET_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    chunk_counts = np.bincount(
                        _hash_ngrams(texts)[0], minlength=shape[1]
                    )
                    counts[languages.index(lang.as_py())] += chunk_counts
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts.flat[nonzero_indices]], ["cell", "n"]
        )

    totals = (
        labelled_docs.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    # Smooth with a shared background distribution so that unseen n-grams favour no language.
    probs = 0.98 * frequencies + 0.01 * frequencies.mean(axis=0) + 0.01 / shape[1]
    return TextModel(
        languages or [UNDETERMINED_LANGUAGE], np.log(probs).astype(np.float32)
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract each page's `page_id`, visible `text`, `host` and `declared` language."""
    return pages.select(
        "page_id",
        regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        extract_host("url").alias("host"),
        lower(regexp_extract("html", _HTML_LANG_PATTERN, 1)).alias("declared"),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Extract features from plain documents, with `source` as the host and no declared language."""
    return docs.selectExpr(
        "doc_id", "text", "source AS host", "string(NULL) AS declared"
    )


def identify_languages(
    features: DataFrame, keys: Sequence[str], model: TextModel, smoothing: float = 10.0
) -> DataFrame:
    """Return each row's `keys` with the predicted `language` and its `probability`.

    The output also includes `host`, the `declared` language and the text-only prediction
    `text_language`, each null if absent. `smoothing` is the weight, in pages, that each group gives
    to its parent's prior.

    Null or empty features are ignored, and a row with no features gets the most common language.
    Ties are broken alphabetically. Duplicate rows count as separate pages. Other columns are
    ignored.
    """
    languages = lit(list(model.languages))
    scored_rows = snapshot(_score_rows(features, keys, model))
    enriched_rows, global_prior = _with_group_votes(scored_rows, len(model.languages))

    def build_prior(language: Column, confidence: float) -> Column:
        one_hot = transform(languages, lambda name: (name == language).cast("int"))
        mixture = zip_with(
            one_hot, global_prior, lambda a, b: confidence * a + (1 - confidence) * b
        )
        return when(array_contains(languages, language), mixture).otherwise(
            global_prior
        )

    def update_prior(level: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            f"{level}_votes", "votes", lambda total, own: F.abs(total - own)
        )
        weight = (col(level) != "").cast("int")
        return _normalise(
            zip_with(other_votes, parent_prior, lambda n, p: weight * n + smoothing * p)
        )

    language_by_tld = {
        tld: language for language, tlds in TLDS_BY_LANGUAGE.items() for tld in tlds
    }
    tld_map = map_from_arrays(lit([*language_by_tld]), lit([*language_by_tld.values()]))
    prior = build_prior(tld_map[col("suffix")], _TRUST_SUFFIX)
    for level in _HOST_LEVELS:
        prior = update_prior(level, prior)
    # P(declared | language) is proportional to P(language | declared) / P(language).
    probs_given_declared = update_prior(
        "declared", build_prior(col("declared"), _TRUST_DECLARED)
    )
    declared_likelihood = zip_with(
        probs_given_declared, global_prior, lambda a, b: a / b
    )
    context_log_probs = zip_with(prior, declared_likelihood, lambda a, b: log(a * b))
    posterior = _softmax(
        zip_with("log_likelihoods", context_log_probs, lambda a, b: a + b)
    )

    def predict_language(probs_col: str) -> Column:
        return element_at(
            languages, array_position(probs_col, array_max(probs_col)).cast("int")
        )

    return enriched_rows.withColumn("posterior", posterior).select(
        "key.*",
        predict_language("posterior").alias("language"),
        array_max("posterior").alias("probability"),
        expr("nullif(host, '') AS host"),
        expr("nullif(declared, '') AS declared"),
        when(array_max("votes") > 0, predict_language("votes")).alias("text_language"),
    )


def _score_rows(
    features: DataFrame, keys: Sequence[str], model: TextModel
) -> DataFrame:
    """Score each row independently. `votes` is the text-only posterior, or zeros without text."""
    broadcast_model = features.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> dict[str, pa.Array]:
        cleaned_texts = pa.array(
            [" ".join(html.unescape(text).split()) for text in to_python_strings(texts)]
        )
        scores = broadcast_model.value.log_likelihoods(cleaned_texts)
        return {
            "log_likelihoods": build_list_array(
                scores.ravel(), scores.shape[1] * np.arange(len(scores) + 1)
            )
        }

    feature_cols = [
        sanitize_text(name).alias(name) for name in ("text", "host", "declared")
    ]
    rows = features.select(struct(*keys).alias("key"), *feature_cols)
    has_text = (array_min("log_likelihoods") < 0).cast("int")
    return with_kernel_columns(
        rows, col("text"), score_texts, {"log_likelihoods": "array<double>"}
    ).select(
        *("key", "host", "declared", "log_likelihoods"),
        regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        regexp_extract("host", r"\.([a-z][^.]*)$", 1).alias("suffix"),
        transform(_softmax(col("log_likelihoods")), lambda p: p * has_text).alias(
            "votes"
        ),
    )


def _with_group_votes(
    scored_rows: DataFrame, n_languages: int
) -> tuple[DataFrame, Column]:
    """Return the rows with vote totals for their four groups, and the global language distribution.

    The input is aggregated once and joined once. All levels are rolled up from that aggregate.
    """
    votes = array(*[F.sum(col("votes")[n]) for n in range(n_languages)]).alias("votes")
    row_count = count("*").alias("n_rows")
    base_totals = snapshot(
        scored_rows.groupBy("declared", *_HOST_LEVELS).agg(votes, row_count)
    )
    global_votes = (
        np.nan_to_num(np.array(base_totals.agg(votes).first().votes, float)) + 1
    )
    group_votes = base_totals.drop("votes", "n_rows")
    for level in ("declared", *_HOST_LEVELS):
        level_lookup = Lookup(
            base_totals.groupBy(level).agg(votes.alias(f"{level}_votes"), row_count)
        )
        group_votes = level_lookup.attach_to(
            group_votes, [level], "inner", "host", level_lookup.rows
        ).drop("n_rows")
    votes_lookup = Lookup(group_votes.drop("suffix", "domain"))
    enriched_rows = votes_lookup.attach_to(
        scored_rows, ["host", "declared"], "inner", "key", counts=base_totals
    )
    return enriched_rows, lit((global_votes / global_votes.sum()).tolist())


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte n-gram in the lowercased texts, and per-text offsets."""
    padding = b" " * (_GRAM_BYTES - 1)
    lowercased = to_python_strings(pc.utf8_lower(texts).cast(pa.large_binary()))
    content = b"".join([padding, padding.join(lowercased), padding])
    ngrams = np.ndarray(len(content) - len(padding), "<u4", content, strides=1)
    buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets, lengths_to_offsets(
        [len(text) + len(padding) for text in lowercased]
    )


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return _normalise(let(logits, exponentiate))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    return let(weights, divide_by_sum)
