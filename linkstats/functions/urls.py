"""URL and link patterns.

The three patterns below define what counts as a link, what a link's
authority is and which website a stored link is counted for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every href value in page HTML: case-sensitive, optional quote, then up to
# the next quote, space or '>'.
HREF_PATTERN = r"""href=['"]?([^'" >]+)"""

# The website a stored link is counted for: text after http:// or https://
# up to the next slash, first match anywhere in the link.
WEBSITE_PATTERN = r"https?://([^/]+)"

# The authority (network location) of a URL, after tab, CR and LF have been
# removed: optional leading control characters and spaces, an optional
# scheme, then '//' and everything up to '/', '?' or '#'.
AUTHORITY_PATTERN = r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"

# Scheme of a link: letter, then letters, digits, '+', '.' or '-', before '://'.
SCHEME_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tab_cr_lf(c: Column | str) -> Column:
    """Remove every tab, CR and LF, as URL parsers do before splitting."""
    return F.translate(_col(c), "\t\r\n", "")


def href_values(html: Column | str) -> Column:
    """Array of all href values in ``html``, left to right, duplicates kept."""
    return F.regexp_extract_all(_col(html), F.lit(HREF_PATTERN), 1)


def authority(url: Column | str) -> Column:
    """Authority of a URL or link; '' when it has none. NULL stays NULL."""
    return F.regexp_extract(strip_tab_cr_lf(url), AUTHORITY_PATTERN, 1)


def has_lone_bracket(auth: Column | str) -> Column:
    """True when the authority holds exactly one of '[' and ']'."""
    a = _col(auth)
    return (F.instr(a, "[") > 0) != (F.instr(a, "]") > 0)


def website(link: Column | str) -> Column:
    """Website a link is counted for, or '' when no http(s):// URL occurs."""
    return F.regexp_extract(_col(link), WEBSITE_PATTERN, 1)


def page_host(url: Column | str) -> Column:
    """Lower-cased host of a page URL: after the first '://', up to '/', '?'
    or '#', without user name or port. NULL when the URL has no '://'."""
    u = _col(url)
    after = F.regexp_extract(u, r"(?s)^.*?://([^/?#]*)", 1)
    no_user = F.regexp_replace(after, r"(?s)^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(F.instr(u, "://") > 0, F.lower(no_port))


def host_key(url: Column | str) -> Column:
    """The page host's labels in reverse order, so that a domain sorts next to its
    subdomains: 'http://www.a.test/' gives 'test,a,www'. '' without a host."""
    return F.coalesce(F.array_join(F.reverse(F.split(page_host(url), r"\.", -1)), ","), F.lit(""))


def label_key(name: Column) -> Column:
    """A name's labels in reverse order, joined by the lowest character, so that
    all names under a domain sort right after it and before any other name."""
    labels = F.split(F.translate(name, "\x00", "\x01"), r"\.", -1)
    return F.array_join(F.reverse(labels), "\x00")


def under_domain(host: Column | str, domain: str) -> Column:
    """True when ``host`` equals ``domain`` or is a subdomain of it."""
    h = _col(host)
    d = domain.lower()
    return (h == F.lit(d)) | h.endswith("." + d)


def link_scheme(link: Column | str) -> Column:
    """Scheme form of a link: the scheme text, '' for '//host' links, else NULL."""
    t = F.regexp_replace(strip_tab_cr_lf(link), r"^[\x00-\x20]+", "")
    return (
        F.when(t.rlike(SCHEME_PATTERN), F.regexp_extract(t, SCHEME_PATTERN, 1))
        .when(t.startswith("//"), F.lit(""))
    )
