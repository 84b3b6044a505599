"""Toxicity classifier regularized to avoid flagging mere mentions of identity groups.

The model is a logistic regression on word and prefix densities. Toxic texts often mention identity
groups, so a naive model would learn the identity terms themselves. To mitigate this bias, each
labelled sentence with an identity term is paired with copies that substitute terms from the same
group, and the squared logit difference is added to the loss: counterfactual logit pairing
(Garg et al., 2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, xxhash64

from mainsight.functions.columns import exprs
from mainsight.llm.batches import (
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    prepare_workers,
    to_python_strings,
    sanitize_text,
    with_kernel_columns,
)
from mainsight.llm.logistic import Sparse, fit_logistic, sigmoid
from mainsight.llm.sampling import sample_labelled_docs
from mainsight.llm.words import Words
from mainsight.operators.joins import spread
from mainsight.sources.workspace import snapshot

# Identity terms. Terms within a group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "white",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("autistic", "blind", "deaf", "disabled"),
    ("elderly", "teenage", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SWAPS_PER_SENTENCE = 3
_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")

# Critical value of the G-test at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.14


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over `terms`, which are whole words or prefixes ending in `*`."""

    terms: pa.Array
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _compute_term_densities(texts, self.terms).times(self.weights)
            + self.intercept
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 8192,
    pairing: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit a model on a deduplicated sample of at most `max_rows` documents with a `toxic` label.

    Features come from the text only: the `max_terms` terms most significantly overrepresented in
    toxic documents. `pairing` is the weight of the counterfactual penalty; 0 disables it. If the
    sample lacks either class, the model flags nothing.
    """
    prepare_workers(docs.sparkSession)
    labelled_docs = sample_labelled_docs(docs, labels, "toxic", max_rows).withColumn(
        "text", sanitize_text("text")
    )
    sample = snapshot(spread(labelled_docs.distinct()))
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
    terms = (
        _select_toxic_terms(sample).limit(max_terms).toArrow()["term"].combine_chunks()
    )

    def extract_features(texts: pa.Array) -> dict[str, pa.Array]:
        matrix = _compute_term_densities(texts, terms)
        offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
        return {
            "terms": build_list_array(matrix.columns, offsets),
            "values": build_list_array(matrix.values, offsets),
        }

    feature_types = {"terms": "array<bigint>", "values": "array<double>"}
    featurized = with_kernel_columns(
        sample, col("text"), extract_features, feature_types
    )
    rows = featurized.select(
        xxhash64("text", "label").alias("order"), "label", *feature_types
    )
    examples = rows.orderBy("order").limit(max_rows).toArrow().combine_chunks()
    features = Sparse(
        pc.list_parent_indices(examples["terms"]).to_numpy(),
        *(pc.list_flatten(examples[name]).to_numpy() for name in feature_types),
        shape=(len(examples), len(terms)),
    )
    penalty = _build_counterfactual_penalty(sample, terms, identity_groups, pairing)
    return ToxicityModel(
        terms, *fit_logistic(features, examples["label"].to_numpy(), penalty)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label, which is 1 when `score >= 0.5`.

    Null or empty text gets the model's lowest score, as does any text with no matching terms.
    """
    scored = with_kernel_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: {"score": model.score(texts)},
        {"score": "double"},
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def generate_counterfactuals(
    docs: DataFrame, identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
) -> DataFrame:
    """Pair each `sentence` containing identity terms with several term-`swapped` variants."""
    group_by_term = {
        term: group for group in identity_groups if len(group) > 1 for term in group
    }
    pattern = r"(?i)\b(?:" + "|".join(map(re.escape, group_by_term)) + r")\b"

    def swap_identity_terms(sentence: str, variant: int) -> str:
        shift = zlib.crc32(sentence.encode()) + variant

        def pick_replacement(match: re.Match) -> str:
            candidates = [
                term
                for term in group_by_term.get(match[0].lower(), ())
                if term != match[0].lower()
            ]
            return candidates[shift % len(candidates)] if candidates else match[0]

        return re.sub(pattern, pick_replacement, sentence)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (chunk for batch in batches for chunk in iter_chunks(batch[0])):
            words = _words(texts)
            mentions = words.where(
                pc.is_in(words.distinct, pa.array(group_by_term, words.distinct.type))
            )
            rows = [
                {
                    "sentence": sentence,
                    "swapped": swap_identity_terms(sentence, variant),
                }
                for text in to_python_strings(texts.filter(mentions.counts > 0))
                for sentence in _SENTENCE_BREAK_PATTERN.split(text)
                if re.search(pattern, sentence)
                for variant in range(_SWAPS_PER_SENTENCE)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    prepare_workers(docs.sparkSession)
    return docs.select(sanitize_text("text")).mapInArrow(
        generate_pairs, "sentence string, swapped string"
    )


def _select_toxic_terms(sample: DataFrame) -> DataFrame:
    """Select terms overrepresented in toxic texts, ordered by descending G statistic.

    A term must pass the G-test and occur at more than three times its rate in clean texts. Each
    distinct word in a text is one occurrence. A stem therefore counts once per word form and can be
    learned from a text or two, while long texts are expected to contain more rare words by chance.
    """
    doc_frequencies = snapshot(_count_document_frequencies(sample))
    label_sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    n_toxic, n_clean = (
        total or 1 for total in doc_frequencies.agg(*label_sums).first()
    )

    def g_term_sql(label: str, total: int) -> str:
        expected = f"(toxic + clean) * {total / (n_toxic + n_clean)}D"
        return f"nvl({label} * ln({label} / ({expected})), 0)"

    prefixes = [
        f"if(length(word) < {n}, NULL, left(word, {n}) || '*')" for n in _PREFIX_LENGTHS
    ]
    return (
        doc_frequencies.withColumn("term", explode(array("word", *exprs(*prefixes))))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(*label_sums)
        .selectExpr(
            "*",
            f"2 * ({g_term_sql('toxic', n_toxic)} + {g_term_sql('clean', n_clean)}) AS g",
        )
        .where(
            f"g > {_SIGNIFICANCE_THRESHOLD} AND toxic / {n_toxic} > 3 * clean / {n_clean}"
        )
        .orderBy(desc("g"), "term")
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each `word`."""

    def extract_distinct_words(texts: pa.Array) -> dict[str, pa.Array]:
        words = _words(texts)
        text_indices, codes = np.divmod(
            np.unique(words.owners << 32 | words.codes), 1 << 32
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return {"words": build_list_array(words.distinct.take(codes), offsets)}

    return (
        with_kernel_columns(
            sample, col("text"), extract_distinct_words, {"words": "array<string>"}
        )
        .select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(*exprs("count_if(label) AS toxic", "count_if(NOT label) AS clean"))
    )


def _build_counterfactual_penalty(
    sample: DataFrame,
    terms: pa.Array,
    identity_groups: Sequence[Sequence[str]],
    weight: float,
) -> Sparse:
    """Build the quadratic form that sums squared logit differences over all counterfactual pairs.

    Only terms derived from identity words have entries, regardless of the number of pairs.
    """

    def compute_gram_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            original, swapped = (
                _compute_term_densities(texts, terms) for texts in batch.columns
            )
            gram = original.minus(swapped).gram()
            yield pa.record_batch(
                [gram.rows, gram.columns, gram.values], ["i", "j", "product"]
            )

    # Shuffle between the two Python steps: sharing a stage would double the Python worker count.
    pairs = spread(generate_counterfactuals(sample, identity_groups))
    partial_grams = pairs.mapInArrow(
        compute_gram_entries, "i long, j long, product double"
    )
    summed = (
        partial_grams.groupBy("i", "j")
        .agg(F.sum("product") * weight / _SWAPS_PER_SENTENCE)
        .toArrow()
    )
    return Sparse(
        *(column.to_numpy() for column in summed.columns),
        shape=(len(terms), len(terms)),
    )


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, removing surrounding and internal punctuation."""
    return Words.of(texts).rewritten(
        lambda words: pc.utf8_lower(
            pc.replace_substring_regex(words, r"['’]s\b|[^\pL\pM\pN]", "")
        )
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words followed by their prefixes of each length (null if a word is too short)."""
    lengths = pc.utf8_length(words)
    prefixes = [
        pc.if_else(
            pc.less(lengths, n), None, pc.utf8_replace_slice(words, n, 1 << 31, "*")
        )
        for n in _PREFIX_LENGTHS
    ]
    return pa.concat_arrays([words, *prefixes])


def _count_terms(words: Words, terms: pa.Array) -> Sparse:
    """Build a sparse document-term count matrix for `terms`."""
    term_ids = (
        pc.index_in(_extract_terms(words.distinct), terms).fill_null(-1).to_numpy()
    )
    term_ids = term_ids.reshape(1 + len(_PREFIX_LENGTHS), len(words.distinct))
    match_indices = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    columns = term_ids[:, words.codes[match_indices]]
    packed_coords, counts = np.unique(
        (words.owners[match_indices] << 32 | columns)[columns >= 0], return_counts=True
    )
    return Sparse(
        *np.divmod(packed_coords, 1 << 32), counts, (len(words.counts), len(terms))
    )


def _compute_term_densities(texts: pa.Array, terms: pa.Array) -> Sparse:
    """Compute log-scaled term counts per 200 words, smoothed by adding 100 to each text length."""
    words = _words(texts)
    counts = _count_terms(words, terms)
    values = np.log1p(200 * counts.values / (words.counts[counts.rows] + 100))
    return Sparse(counts.rows, counts.columns, values, counts.shape)
