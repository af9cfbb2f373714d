"""Column expressions over stored HTML and XML documents.

Stored pages are machine-generated markup, so elements are picked out with regular
expressions evaluated on the executors (JVM-side, inside whole-stage code generation):
``elements`` cuts the outer markup of every element of a tag, ``attr`` reads one attribute,
``inner`` and ``text_of`` give the content.  Only ``plain_text`` (entity decoding and Unicode
NFKD, which Spark SQL has no function for) runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html as _html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Character references that generated pages use, decoded JVM-side in short texts.
BASIC_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&"))

SCHEME_RE = r"^[a-zA-Z][a-zA-Z0-9+.\-]*:"


def elements(doc: Column, tag: str) -> Column:
    """Outer markup of every ``tag`` element, in document order (elements of one tag do not nest)."""
    return F.regexp_extract_all(doc, F.lit(rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>"), 0)


def elements_with_class(doc: Column, cls: str, tags: str = r"\w+") -> Column:
    """Outer markup of elements whose class list holds ``cls`` (closed by the same tag)."""
    rx = rf"""(?is)<({tags})\b[^>]*\bclass\s*=\s*["'](?:[^"']*\s)?{cls}(?:\s[^"']*)?["'][^>]*>.*?</\1\s*>"""
    return F.regexp_extract_all(doc, F.lit(rx), 0)


def start_tags(doc: Column, tag: str) -> Column:
    """Every start tag ``<tag ...>`` of a document (for void elements such as meta and img)."""
    return F.regexp_extract_all(doc, F.lit(rf"(?is)<{tag}\b[^>]*>"), 0)


def has_attr(elem: Column, name: str) -> Column:
    return elem.rlike(rf"(?is)^<\w+\b[^>]*\s{name}\s*=")


def attr(elem: Column, name: str) -> Column:
    """Value of attribute ``name`` of the element's start tag, common character references
    decoded, or NULL when it has none."""
    dq = F.regexp_extract(elem, rf'(?is)^<\w+\b[^>]*?\s{name}\s*=\s*"([^"]*)"', 1)
    sq = F.regexp_extract(elem, rf"(?is)^<\w+\b[^>]*?\s{name}\s*=\s*'([^']*)'", 1)
    return F.when(has_attr(elem, name), decode_entities(F.when(elem.rlike(rf'(?is)^<\w+\b[^>]*?\s{name}\s*=\s*"'), dq).otherwise(sq)))


def inner(elem: Column) -> Column:
    """Markup between the element's start and end tags."""
    return F.regexp_extract(elem, r"(?is)^<[^>]*>(.*)</\w+\s*>$", 1)


def decode_entities(c: Column) -> Column:
    for ent, ch in BASIC_ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def strip_tags(c: Column) -> Column:
    """Markup without script and style content, comments and tags."""
    c = F.regexp_replace(c, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    c = F.regexp_replace(c, r"(?s)<!--.*?-->", "")
    return F.regexp_replace(c, r"(?s)<[^>]*>", "")


def text_of(elem_or_markup: Column) -> Column:
    """Text content of markup: tags removed, common character references decoded."""
    return decode_entities(strip_tags(elem_or_markup))


def squash(c: Column) -> Column:
    """White space collapsed to single spaces and trimmed."""
    return F.trim(F.regexp_replace(c, r"[\s ]+", " "))


def first_text(doc: Column, tag: str) -> Column:
    """Trimmed text of the first ``tag`` element, or NULL."""
    e = F.try_element_at(elements(doc, tag), F.lit(1))
    return F.trim(text_of(inner(e)))


def body_markup(doc: Column) -> Column:
    """Content of the body element up to ``</body>`` or the end; NULL without a body element."""
    has_body = doc.rlike(r"(?is)<body\b")
    return F.when(has_body, F.regexp_replace(F.regexp_extract(doc, r"(?is)<body\b[^>]*>(.*)$", 1), r"(?is)</body\s*>.*$", ""))


@F.pandas_udf(StringType())
def _unescape_nfkd(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKD", _html.unescape(x)))


def plain_text(doc: Column) -> Column:
    """Text nodes of the body joined, script and style excluded, character references
    decoded, newlines as spaces, Unicode NFKD applied; ``''`` without a body."""
    raw = F.replace(strip_tags(body_markup(doc)), F.lit("\n"), F.lit(" "))
    return F.coalesce(_unescape_nfkd(F.replace(raw, F.lit("\r\n"), F.lit(" "))), F.lit(""))


def url_origin(url: Column) -> Column:
    """``scheme://host[:port]`` of an absolute URL."""
    return F.regexp_extract(url, r"^([a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*)", 1)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal for a path (only paths holding '.' are rewritten)."""
    segs = F.split(path, "/")
    empty = F.array().cast("array<string>")

    def step(acc, s):
        return (
            F.when(s == ".", acc)
            .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .otherwise(F.concat(acc, F.array(s)))
        )

    rebuilt = F.array_join(F.aggregate(segs, empty, step), "/")
    trailing = path.rlike(r"(^|/)\.\.?$")
    rebuilt = F.when(trailing, F.concat(rebuilt, F.lit("/"))).otherwise(rebuilt)
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), rebuilt).otherwise(path)


def resolve_url(base: Column, href: Column) -> Column:
    """``href`` resolved against the absolute URL ``base`` (RFC 3986 reference resolution)."""
    h = F.trim(href)
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.\-]*):", 1)
    origin = url_origin(base)
    no_frag = F.regexp_replace(base, "#.*$", "")
    no_query = F.regexp_replace(no_frag, r"\?.*$", "")
    directory = F.regexp_replace(url_path(base), "[^/]*$", "")
    h_path = F.regexp_extract(h, r"^([^?#]*)", 1)
    h_rest = F.regexp_extract(h, r"^[^?#]*(.*)$", 1)
    rel_path = F.concat(F.when(directory == "", F.lit("/")).otherwise(directory), h_path)
    return (
        F.when(h.rlike(SCHEME_RE), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, remove_dot_segments(h_path), h_rest))
        .when(h.startswith("?"), F.concat(no_query, h))
        .when(h.startswith("#"), F.concat(no_frag, h))
        .when(h == "", no_frag)
        .otherwise(F.concat(origin, remove_dot_segments(rel_path), h_rest))
    )


def https_url(c: Column) -> Column:
    """Scheme-less ``//host/...`` URLs get ``https:``."""
    return F.when(c.startswith("//"), F.concat(F.lit("https:"), c)).otherwise(c)


def xml_values(doc: Column, tag: str) -> Column:
    """Text of every ``<tag>`` element of an XML document, in order, common character references
    decoded (tag may carry a prefix)."""
    t = tag.replace(":", r"\:")
    return F.transform(F.regexp_extract_all(doc, F.lit(rf"(?s)<{t}>(.*?)</{t}>"), 1), lambda x: F.trim(decode_entities(x)))
