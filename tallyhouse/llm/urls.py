"""Column expressions for parsing URLs and extracting the aliases declared in a page's HTML."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text import ascii_lower

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts too, so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL, dropping the scheme and fragment, which do not identify a distinct page. Null if no host."""
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return F.when(
        extract_host(url) != "",
        F.concat(F.lit("://"), extract_host(url), path, _extract_url_part(url, 3)),
    )


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve a link against ``base_url``, omitting the scheme unless the link has one. Null for non-page links."""
    site_root = F.concat(F.lit("://"), extract_host(base_url))
    link_path, query_and_fragment = (
        F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, F.lit("/"), link_path)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("?"), F.concat(site_root, extract_path(base_url), link))
        .otherwise(F.concat(site_root, _remove_dot_segments(path), query_and_fragment))
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and ``target`` of every canonical link and meta refresh in the pages' ``html``."""
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_LINK_OR_META_TAG))).alias("tag"),
    )
    tag = F.col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & _extract_attribute(tag, "http-equiv").rlike(
        "(?i)^refresh$"
    )
    refresh_target = F.regexp_extract(
        _extract_attribute(tag, "content"), _REFRESH_TARGET, 1
    )
    raw_link = F.when(is_canonical, _extract_attribute(tag, "href")).otherwise(
        refresh_target
    )
    link = F.replace(F.btrim(raw_link, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&"))
    links = tags.where(is_canonical | is_refresh).select("url", link.alias("link"))
    return links.select(
        "url", resolve_link(F.col("url"), F.col("link")).alias("target")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value; empty if the attribute is missing."""
    return F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)""", 1
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
