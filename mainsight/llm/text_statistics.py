"""Word, line and character counts used as inputs to the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mainsight.llm.batches import sanitize_text, with_kernel_columns
from mainsight.llm.words import Words, mix64

REPEAT_WINDOW = 8

COUNT_COLUMNS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in an 8-word window that the text has more than once",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the one before",
    "n_upper_words": "words whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_short_words": "words of up to three code points",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the `COUNT_COLUMNS` for each text. All counts are 0 for null, empty or blank text."""
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        _compute_text_counts,
        dict.fromkeys(COUNT_COLUMNS, "bigint"),
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.invert(pc.ascii_is_space(lines.distinct)))
    lengths = pc.utf8_length(words.distinct)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return words.total(np.asarray(distinct_word_values)[words.codes])

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - _count_distinct_words(lines),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_distinct_words": _count_distinct_words(words),
        "n_doubled_words": words.total(repeats_previous),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.distinct)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
        "n_short_words": sum_per_text(pc.less_equal(lengths, 3)),
        "n_sentences": sum_per_text(
            pc.not_equal(pc.ascii_rtrim(words.distinct, ".?!"), words.distinct)
        ),
    }


def _count_distinct_words(words: Words) -> np.ndarray:
    sorted_keys = np.sort(words.owners << 32 | words.codes)
    return words.total(np.diff(sorted_keys, prepend=-1) != 0)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated n-grams, compared by a 64-bit hash of their words and text index."""
    hashes, lengths = words.window_hashes(REPEAT_WINDOW)
    starts = np.flatnonzero(lengths == REPEAT_WINDOW)
    keys = (hashes ^ mix64(words.owners.astype(np.uint64)))[starts]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_mask = np.zeros(len(words.codes), bool)
    repeat_mask[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return repeat_mask
