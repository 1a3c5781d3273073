"""The absolute web address that a link on a page leads to, by the reference
resolution of RFC 3986, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkstats.functions import urls

# The parts of any reference: scheme with ':', authority with '//', path, and query with '?'. A fragment may follow.
_PARTS = r"(?s)^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(?:#.*)?\z"
_OUTER = "".join(map(chr, range(0x21)))


def reference_parts(link: Column) -> Column:
    """Scheme, authority, path and query of a link as an array, each with its
    mark, '' where absent. Tabs and line ends do not count, nor do control
    characters and spaces at the ends. The fragment is left out."""
    text = F.btrim(urls.strip_tab_cr_lf(link), F.lit(_OUTER))
    return F.split(F.regexp_replace(text, _PARTS, "$1\n$2\n$3\n$4"), "\n", -1)  # no line end is left in the text


def without_dots(path: Column) -> Column:
    """An absolute path with its '.' and '..' segments carried out."""
    segments = F.slice(F.split(path, "/"), 2, F.length(path) + 1)
    walk = lambda done, s: (
        F.when(s == ".", done).when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(s)))
    )
    kept = F.aggregate(segments, F.array().cast("array<string>"), walk)
    open_end = F.when(path.rlike(r"/\.\.?\z"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(F.concat(kept, open_end), "/"))).otherwise(path)


def web_address(link: Column, page: Column) -> Column:
    """The http or https address that ``link`` leads to from ``page``; NULL for
    any other. Both are given by their ``reference_parts``.

    Scheme and authority are in lower case, an empty path is '/', and there is
    no fragment. Authorities that are empty or hold a lone bracket lead nowhere.
    """
    link, page = ({n: parts[i] for i, n in enumerate(("scheme", "authority", "path", "query"))} for parts in (link, page))
    own_scheme, own_host = link["scheme"] != "", link["authority"] != ""
    scheme = F.lower(F.when(own_scheme, link["scheme"]).otherwise(page["scheme"]))
    host = F.lower(F.when(own_scheme | own_host, link["authority"]).otherwise(page["authority"]))
    beside = F.concat(F.regexp_extract(page["path"], r"(?s)^(.*/)", 1), link["path"])
    path = (
        F.when(own_scheme | own_host | link["path"].startswith("/"), without_dots(link["path"]))
        .when(link["path"] == "", page["path"])
        .otherwise(without_dots(F.when(page["path"] == "", F.concat(F.lit("/"), link["path"])).otherwise(beside)))
    )
    same_page = ~own_scheme & ~own_host & (link["path"] == "") & (link["query"] == "")
    query = F.when(same_page, page["query"]).otherwise(link["query"])
    leads = scheme.isin("http:", "https:") & (F.length(host) > 2) & ~urls.has_lone_bracket(host)
    return F.when(leads, F.concat(scheme, host, F.when(path == "", "/").otherwise(path), query))
