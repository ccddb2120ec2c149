"""Resolving links against a base URL as a column expression.

Semantics are those of ``urllib.parse.urljoin`` (relative-reference
resolution): absolute links stay as they are, root-relative links take the
base's scheme and host, query-only links replace the base's query, and other
relative forms resolve against the base path with dot segments removed.

The common shapes on listing pages (root-relative, absolute http(s) and
query-only links with plain characters) are resolved with JVM string
functions.  Anything else (dot segments, ``;`` parameters, control
characters, empty trailing ``?`` or ``#``, odd schemes) goes to a vectorised
Arrow UDF that calls ``urljoin`` itself; it receives nulls for the rows the
fast path already covers.

A malformed link, such as one with an unclosed bracket in its host, or a
malformed base has no absolute URL and gives null; it never fails the job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end in \z: $ would also match before a line break that ends the link.
# Hosts in plain characters; brackets and others have rules of their own.
_HOST = r"[\x21-\x7E&&[^/?#;\\\[\]]]+"
# A base whose scheme, host, path and query need no normalisation.
_PLAIN_BASE = rf"^https?://{_HOST}(/[^?#;\s\\]*)?(\?[^#\s]*)?(#[^\s]*)?\z"
# Root-relative link: one leading slash, no ;, backslash or whitespace/controls.
_ROOT_RELATIVE = r"^/[^/?#;\s\\\x00-\x1f][^?#;\s\\\x00-\x1f]*(\?[^#\s\x00-\x1f]*)?(#[^\s\x00-\x1f]*)?\z|^/(\?[^#\s\x00-\x1f]*)?(#[^\s\x00-\x1f]*)?\z"
# Absolute http(s) link with the same restrictions.
_ABSOLUTE = rf"^https?://{_HOST}(/[^?#;\s\\\x00-\x1f]*)?(\?[^#\s\x00-\x1f]*)?(#[^\s\x00-\x1f]*)?\z"
# Query-only link.
_QUERY_ONLY = r"^\?[^#\s\x00-\x1f]*(#[^\s\x00-\x1f]*)?\z"
# Dot segments in the path part, and empty trailing query or fragment markers.
_DOT_SEGMENT = r"^[^?#]*(^|/)\.\.?(/|\z|\?|#)"
_EMPTY_TAIL = r"(\?\z|\?#|#\z)"


@F.pandas_udf(T.StringType())
def _urljoin_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    from urllib.parse import urljoin

    def absolute(b: str | None, h: str | None) -> str | None:
        if b is None or h is None:
            return None
        try:
            return urljoin(b, h)
        except ValueError:
            return None

    return pd.Series([absolute(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_links(base: Column, href: Column) -> Column:
    """Absolute URL of ``href`` relative to ``base`` (null if either is null or malformed)."""
    authority = F.regexp_extract(base, r"^([a-z][a-z0-9+.-]*://[^/?#]*)", 1)
    base_no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    clean_href = ~href.rlike(_DOT_SEGMENT) & ~href.rlike(_EMPTY_TAIL)
    plain_base = base.rlike(_PLAIN_BASE) & ~base.rlike(_DOT_SEGMENT)
    root = plain_base & clean_href & href.rlike(_ROOT_RELATIVE)
    absolute = clean_href & href.rlike(_ABSOLUTE)
    query = plain_base & clean_href & href.rlike(_QUERY_ONLY)
    fast = F.coalesce(root | absolute | query, F.lit(False))
    slow = _urljoin_udf(F.when(~fast, base), F.when(~fast, href))
    return (
        F.when(base.isNull() | href.isNull(), F.lit(None).cast("string"))
        .when(absolute, href)
        .when(root, F.concat(authority, href))
        .when(query, F.concat(base_no_query, href))
        .otherwise(slow)
    )
