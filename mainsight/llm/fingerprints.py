"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL.

Each k-gram of tokens is hashed, and the minimum of every `window` consecutive hashes is selected
with its position. Two texts that share `k + window - 1` consecutive tokens therefore share a
selected hash within that passage, while only about `2 / (window + 1)` of all hashes are retained.

No shuffle is needed. Spark's array functions cannot carry state between elements, so rolling hashes
and sliding minima are built by doubling: from spans of 1 to spans of 2, 4 and so on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from mainsight.llm.batches import sanitize_text
from mainsight.llm.expressions import bisect, let

# A token is a character of a script written without spaces, or a run of other letters and digits.
# The ranges are Thai and Lao, then kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u9fff"
WORD_PATTERN = (
    rf"[{_UNSPACED_SCRIPT_RANGES}]|[\pL\pN\pM&&[^{_UNSPACED_SCRIPT_RANGES}]]+"
)
CHARACTER_PATTERN = r"\S"

_LOW_32_BITS_MASK = (1 << 32) - 1


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = 4,
    window: int = 8,
    tokens: str = WORD_PATTERN,
) -> DataFrame:
    """Add an array of (`position`, `hash`) structs, ordered by zero-based token position.

    `tokens` is the token regex. Case and unmatched characters are ignored; if nothing matches, the
    whole text is one token. Fewer than `k` tokens count as one k-gram, and fewer than `window`
    hashes as one window, so only null or empty text has an empty fingerprint.
    """
    if min(k, window) < 1:
        raise ValueError("k and window must be positive")

    def build_fingerprint(token_hashes: Column) -> Column:
        kgram_hashes = _drop_partial_windows(
            _hash_kgrams(token_hashes, k), size(token_hashes), k
        )
        return let(kgram_hashes, lambda hashes: _winnow(hashes, window))

    return docs.withColumn(
        output_col,
        let(_hash_tokens(sanitize_text(text_col), tokens), build_fingerprint),
    )


def jaccard_similarity(left: str, right: str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    a, b = col(left)["hash"], col(right)["hash"]
    similarity = try_divide(size(array_intersect(a, b)), size(array_union(a, b)))
    return coalesce(similarity, lit(1.0))


def matched_positions(left: str, right: str) -> Column:
    """Return the token positions of the hashes in `left` that also occur in `right`."""

    def find_positions(right_hashes: Column) -> Column:
        def is_shared(entry: Column) -> Column:
            return (
                get(
                    right_hashes,
                    bisect(right_hashes, lambda value: value < entry["hash"]),
                )
                == entry["hash"]
            )

        return F.filter(left, is_shared)["position"]

    return let(sort_array(col(right)["hash"]), find_positions)


def format_fingerprint(fingerprint_col: str) -> Column:
    """Format a fingerprint as `position:hash` pairs with hexadecimal hashes."""
    pairs = transform(
        fingerprint_col, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return concat_ws(" ", pairs)


def _hash_tokens(text: Column, pattern: str) -> Column:
    def fall_back_to_text(matches: Column) -> Column:
        return when((size(matches) == 0) & (text != ""), array(text)).otherwise(matches)

    tokens = let(regexp_extract_all(lower(text), lit(pattern), 0), fall_back_to_text)
    return transform(tokens, lambda token: xxhash64(token))


def _hash_kgrams(tokens: Column, k: int) -> Column:
    """Compute cyclic polynomial rolling hashes: XOR `k` token hashes, each rotated by its offset."""
    if k == 1:
        return tokens
    span = k - 1 if k % 2 else k // 2

    def combine_hashes(prefix: Column, suffix: Column) -> Column:
        rotated = shiftleft(suffix, span % 64).bitwiseOR(
            shiftrightunsigned(suffix, -span % 64)
        )
        return coalesce(prefix.bitwiseXOR(rotated), prefix)

    def extend_hashes(prefixes: Column) -> Column:
        return zip_with(
            prefixes, _drop_first(tokens if k % 2 else prefixes, span), combine_hashes
        )

    return let(_hash_kgrams(tokens, span), extend_hashes)


def _winnow(hashes: Column, window: int) -> Column:
    """Select each window's minimum hash by its upper 32 bits, taking the rightmost on ties."""
    # Store the inverted position in the lower 32 bits so that one comparison also breaks ties.
    keys = transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_32_BITS_MASK) - position
    )
    min_keys = array_distinct(
        _drop_partial_windows(_sliding_min(keys, window), size(hashes), window)
    )

    def decode_key(key: Column) -> Column:
        position = bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(position.alias("position"), get(hashes, position).alias("hash"))

    return transform(min_keys, decode_key)


def _sliding_min(keys: Column, width: int) -> Column:
    """Return the minimum of the window of `width` keys starting at each position."""
    if width == 1:
        return keys
    half_minima = _sliding_min(keys, (width + 1) // 2)
    return let(
        half_minima,
        lambda m: zip_with(m, _drop_first(m, width // 2), lambda a, b: least(a, b)),
    )


def _drop_partial_windows(windows: Column, n_items: Column, width: int) -> Column:
    """Drop windows truncated by the end of the array, always keeping the first window."""
    return F.slice(windows, 1, greatest(n_items - (width - 1), lit(1)))


def _drop_first(items: Column, count: int) -> Column:
    return F.slice(items, count + 1, size(items))
