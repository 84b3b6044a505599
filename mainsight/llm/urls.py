"""Column expressions for parsing URLs. Malformed URLs yield empty components rather than errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    sort_array,
    split,
    trim,
    when,
)

from mainsight.llm.expressions import let

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"

# Longer keys are truncated to this length and suffixed with a hash of the full key.
_MAX_KEY_CHARS = 1000


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host without `www.` or a trailing dot; empty if there is no host."""
    return regexp_replace(_extract_url_part(url, 1), r"^www\d*\.|\.$", "")


def to_surt_key(url: Column | str) -> Column:
    """A sort key that keeps a site's pages together: `org,example,blog)/post?a=1&b=2`.

    Scheme, case, `www.`, a default port, a final slash, the fragment and the order of parameters
    make no difference. Null counts as empty. A key has no spaces or control characters.
    """
    query = array_join(sort_array(split(_extract_url_part(url, 4), "&")), "&")
    key = concat(
        array_join(reverse(split(extract_host(url), r"\.")), ","),
        regexp_replace(_extract_url_part(url, 2), "^:(80|443)$", ""),
        lit(")/"),
        btrim(_extract_url_part(url, 3), lit("/")),
        regexp_replace(query, "^(?=.)", "?"),
    )

    def truncate_key(full_key: Column) -> Column:
        truncated = concat(left(full_key, lit(_MAX_KEY_CHARS)), sha2(full_key, 256))
        return when(length(full_key) > _MAX_KEY_CHARS, truncated).otherwise(full_key)

    return let(regexp_replace(key, r"[\x00-\x20]", "%20"), truncate_key)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(lower(trim(coalesce(url, lit("")))), _URL_PATTERN, group)
