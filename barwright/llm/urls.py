"""Parse and canonicalize URLs with lenient regexes that tolerate malformed crawl data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.llm.expressions import ascii_lower

_URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 2))


def path(url: Column) -> Column:
    """Return the path, up to any ``?`` or ``#``, or an empty string if there is no ``://``."""
    return _extract_url_part(url, 3)


def extract_section(url: Column) -> Column:
    """Return the path's first directory, e.g. ``/en/``, or an empty string for top-level pages."""
    return F.regexp_extract(path(url), "^/[^/]*/", 0)


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    The scheme and host are lowercased and an empty path becomes ``/``. The default port, fragment
    and tracking parameters are removed, and the remaining parameters are sorted. Nulls and strings
    without ``://`` are returned unchanged.
    """
    origin = F.concat(
        ascii_lower(_extract_url_part(url, 1)), F.lit("://"), extract_host(url)
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    query_params = F.filter(
        F.split(_extract_url_part(url, 4), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    base_url = F.concat(origin, F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/")))
    return F.when(url.contains("://"), F.concat_ws("?", base_url, query)).otherwise(url)
