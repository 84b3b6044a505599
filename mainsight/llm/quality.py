"""Quality filtering with two fixed rules and a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when, xxhash64

from mainsight.llm.decision_list import Rule, first_match, learn_rules
from mainsight.llm.sampling import sample_labelled_docs
from mainsight.llm.text_statistics import with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features available to learned rules, as (numerator, denominator) columns. Length is excluded so
# that a rule treats long and short texts with the same composition alike.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but have `quality` 0 in `labels`.

    Rules are fitted on a sample of at most `max_rows` labelled documents, deduplicated by features
    and label. Returns no rules unless both classes are present.
    """
    sample = _with_ratios(
        sample_labelled_docs(docs, labels, "quality", max_rows), "text"
    )
    examples = (
        sample.where("NOT base_failed")
        .selectExpr(*RATIOS, "NOT label AS bad")
        .distinct()
    )
    shuffled = examples.orderBy(xxhash64(*examples.columns)).limit(max_rows)
    return learn_rules(shuffled.toArrow().to_pandas(), "bad")


def with_quality(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add the text counts, `RATIOS` features and quality filter result to each document.

    `base_failed` is true if the text has under 20 words, including null and empty text, or if over
    30% of its words are in repeated n-grams. `rejected_by` is the first matching rule, fixed or
    learned, and `kept` is true if none matches. Threshold comparisons are strict.
    """
    base_rejection = when(col("n_words") < MIN_WORDS, f"n_words < {MIN_WORDS}").when(
        col("base_failed"), f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}"
    )
    classified = _with_ratios(docs, text_col).withColumn(
        "rejected_by", base_rejection.otherwise(first_match(rules))
    )
    return classified.withColumn("kept", col("rejected_by").isNull())


def _with_ratios(docs: DataFrame, text_col: str) -> DataFrame:
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_statistics(docs, text_col).withColumns(
        {**ratios, "base_failed": base_failed}
    )
