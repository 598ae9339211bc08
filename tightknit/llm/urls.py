"""Parse, normalize and resolve URLs, and extract the alias URLs declared in a page's HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from tightknit.llm.documents import lower_ascii, null_to_empty

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid|msclkid)="
# Also match comments and scripts, so that tags inside them are skipped.
_LINK_OR_META = (
    r"<(?is:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Strips the scheme, default port, trailing dot of the host, tracking parameters and fragment.
    """
    host = regexp_replace(host_of(url), r"\.?(?::80|:443)?\z", "")
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    query = concat_ws(
        "&", F.filter(parameters, lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    path = coalesce(nullif(path_of(url), lit("")), lit("/"))
    return when(host != "", concat_ws("?", concat(host, path), nullif(query, lit(""))))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base, pattern, 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    base_dir = concat(regexp_extract(path_of(base), "(?s)^(.*)/", 1), lit("/"))
    ref_path = regexp_replace(
        regexp_extract(reference, "^[^?#]*", 0), r"(?:^|/)\.\.?\z", "$0/"
    )
    path = when(ref_path.startswith("/"), ref_path).otherwise(
        concat(base_dir, ref_path)
    )
    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    query_and_fragment = regexp_replace(reference, "^[^?#]*", "")
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            concat(extract_base_prefix("^[^:]*:"), reference),
        )
        .when(
            reference.startswith("?"), concat(extract_base_prefix("^[^?#]*"), reference)
        )
        .when(ref_path == "", concat(extract_base_prefix("^[^#]*"), reference))
        .otherwise(
            concat(
                extract_base_prefix("^.*?://[^/?#]*"),
                concat_ws("/", segments),
                query_and_fragment,
            )
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"(?i)url\s*=\s*['\"]?([^'\"]*)", 1
        )
        link = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(link), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(null_to_empty(html), lit(_LINK_OR_META), 1)
    links = F.filter(
        transform(array_remove(tags, ""), extract_target), lambda link: link != ""
    )
    return transform(array_distinct(links), lambda link: resolve_url(url, link))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return regexp_replace(raw_value, r"""^["']|["']\z""", "")
