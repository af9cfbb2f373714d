"""Product pages of shops that each build their pages differently.

A table of selectors says where each shop keeps a field.  Pages are parsed once, in Arrow batches, by
``selector_values``; everything after that is column expressions over the values found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions import html as H
from ecoweave.functions.markup import Element, read_page, squash
from ecoweave.operators.normalize import parse_price

OK = 200
FOUND = "array<struct<selector_id: bigint, field: string, attempt: int, values: array<string>>>"
METADATA = "array<struct<syntax: string, item_type: string, meta_key: string, meta_value: string>>"
#: Modes in which a page's metadata may be asked for; null asks for everything.
METADATA_MODES = ("micro", "all-in-one")


def readable(pages: DataFrame) -> Column:
    """Whether a fetch succeeded and has a page to read."""
    return F.coalesce((pages["http_status"] == OK) & pages["body"].rlike(r"\S"), F.lit(False))


@cache
def _pattern(text: str | None) -> re.Pattern[str] | None:
    """A compiled pattern; null and patterns that do not compile are never found."""
    try:
        return re.compile(text) if text else None
    except re.error:
        return None


def select_values(elements: dict[str, list[Element]], selector: dict) -> list[str]:
    """Values that one selector finds among a page's elements, given by tag."""
    attribute, skip, stop = selector["attribute"], _pattern(selector["skip_pattern"]), _pattern(selector["stop_pattern"])
    out = []
    for element in elements.get(selector["tag"].lower(), ()):
        if selector["class_name"] is not None and selector["class_name"] not in element.classes():
            continue
        value = element.text() if attribute is None else squash(element.attrs.get(attribute.lower(), ""))
        if not value or skip and skip.search(value):
            continue
        if stop and stop.search(value):
            break
        if selector["pattern"]:
            match = (pattern := _pattern(selector["pattern"])) and pattern.search(value)
            value = match[0] if match else ""
        if value:
            out.append(value)
            if not selector["many"]:
                break
    return out


def _over_pages(pages: DataFrame, read: Callable[[Element, dict], list[dict]], name: str, kind: str) -> DataFrame:
    """Replace ``body`` by what ``read`` finds in the parsed page (it also gets the row's other columns)."""
    schema = pages.drop("body").withColumn(name, F.lit(None).cast(kind)).schema
    values = pa.schema([(x.name, x.type) for x in pages.sparkSession.createDataFrame([], schema.simpleString()).toArrow().schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [read(read_page(row["body"]), row) for row in part.to_pylist()]
                kept = [part.column(x) for x in values.names[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, values.field(name).type)], schema=values)

    return pages.mapInArrow(run, schema)


def selector_values(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """What each shop's selectors find on its readable pages.

    Returns ``page_id``, ``site``, ``url``, ``fetched_at``, ``required`` (the fields a page must have) and
    ``found``: the values of every selector that has any, by field and attempt.  Both are null for pages
    of a site without selectors.
    """
    columns = [x for x in selectors.columns if x not in ("site", "required")]
    own = selectors.groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("field", "attempt", *[x for x in columns if x not in ("field", "attempt")]))).alias("selectors"),
        F.array_sort(F.collect_set(F.when(F.col("required"), F.col("field")))).alias("required"),
    )
    pages = pages.where(readable(pages)).select("page_id", "site", "url", "fetched_at", "body")

    def read(page: Element, row: dict) -> list[dict] | None:
        if row["selectors"] is None:
            return None
        elements: dict[str, list[Element]] = {}
        for element in page.walk():
            elements.setdefault(element.tag, []).append(element)
        found = ((selector, select_values(elements, selector)) for selector in row["selectors"])
        return [{**{x: selector[x] for x in ("selector_id", "field", "attempt")}, "values": values} for selector, values in found if values]

    return _over_pages(pages.join(own, "site", "left"), read, "found", FOUND).drop("selectors")


def _values(field: str) -> Column:
    """Values of a field by the lowest attempt that has any; an empty array without one."""
    first = F.try_element_at(F.filter("found", lambda x: x["field"] == field), F.lit(1))
    return F.coalesce(first["values"], F.array().cast("array<string>"))


def site_records(values: DataFrame) -> DataFrame:
    """Product records in one layout from the values of ``selector_values``, for pages with all required fields."""
    amount, currency = parse_price(F.try_element_at(_values("price"), F.lit(1)))
    return values.where(F.size(_missing()) == 0).select(
        "page_id",
        "site",
        "url",
        F.try_element_at(_values("name"), F.lit(1)).alias("name"),
        amount.alias("amount"),
        currency.alias("currency"),
        F.try_element_at(_values("material"), F.lit(1)).alias("material"),
        F.array_distinct(_values("colors")).alias("colors"),
        F.array_distinct(F.transform(_values("images"), lambda x: H.resolve_url(F.col("url"), x))).alias("images"),
        F.when(F.size(_values("description")) > 0, F.array_join(_values("description"), " ")).alias("description"),
    )


def _missing() -> Column:
    """Required fields without a value; null for sites without selectors."""
    return F.array_except("required", F.transform("found", lambda x: x["field"]))


def site_rejects(pages: DataFrame, values: DataFrame) -> DataFrame:
    """Pages that give no record: ``page_id``, ``site``, ``url`` and ``reason``."""
    why = F.when(F.col("http_status") != OK, F.concat(F.lit("fetch failed: "), F.col("http_status").cast("string"))).otherwise("no page body")
    failed = pages.where(~readable(pages)).select("page_id", "site", "url", why.alias("reason"))
    why = F.when(F.col("found").isNull(), "no selectors").otherwise(F.concat(F.lit("missing: "), F.array_join(_missing(), ", ")))
    bare = values.where(F.col("found").isNull() | (F.size(_missing()) > 0))
    return failed.unionByName(bare.select("page_id", "site", "url", why.alias("reason")))


def selector_health(values: DataFrame, selectors: DataFrame) -> DataFrame:
    """Month by month, on how many of its site's pages each selector finds its field.

    ``found`` counts pages where the selector has a value, ``used`` those of them where no lower attempt
    has one, and ``stopped`` marks months without any after a month with some.
    """
    month = F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    pages = values.groupBy("site", month).agg(F.count("*").alias("pages"))
    own = values.select(month, "found", F.explode("found").alias("one"))
    lower = F.exists("found", lambda x: (x["field"] == F.col("one.field")) & (x["attempt"] < F.col("one.attempt")))
    hits = own.groupBy(F.col("one.selector_id").alias("selector_id"), "month").agg(F.count("*").alias("found"), F.count_if(~lower).alias("used"))
    out = selectors.select("selector_id", "site", "field", "attempt").join(pages, "site").join(hits, ["selector_id", "month"], "left")
    out = out.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("found", "used")})
    before = Window.partitionBy("selector_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    stopped = (F.col("found") == 0) & (F.coalesce(F.max("found").over(before), F.lit(0)) > 0)
    return out.select("selector_id", "month", "site", "field", "attempt", "pages", "found", "used", stopped.alias("stopped"))


# ---------------------------------------------------------------- metadata in markup attributes


def page_properties(page: Element) -> list[dict]:
    """Properties in microdata, RDFa and microformat classes, each with the nearest item around it."""
    out: dict[tuple, None] = {}
    todo: list[tuple[Element, dict[str, str | None]]] = [(page, {})]
    while todo:
        at, around = todo.pop()
        attrs, classes = at.attrs, at.classes()
        opened: dict[str, str | None] = {}
        if "itemscope" in attrs:
            opened["microdata"] = squash(attrs["itemtype"]) if "itemtype" in attrs else None
        if "typeof" in attrs:
            opened["rdfa"] = squash(attrs["typeof"])
        if item := next((x for x in classes if x.startswith("h-")), None):
            opened["microformat"] = item
        if not opened and around:
            names = {
                "microdata": attrs.get("itemprop", "").split(),
                "rdfa": attrs.get("property", "").split(),
                "microformat": [x.partition("-")[2] for x in classes if re.match("(p|u|dt|e)-.", x)],
            }
            if any(names[syntax] for syntax in around):
                given = next((attrs[x] for x in ("content", "datetime", "href", "src") if x in attrs), None)
                value = at.text() if given is None else squash(given)
                out.update(dict.fromkeys((syntax, item, name, value) for syntax, item in around.items() for name in names[syntax]))
        inner = around | opened
        todo.extend((x, inner) for x in reversed(at.items) if isinstance(x, Element))
    return [dict(zip(("syntax", "item_type", "meta_key", "meta_value"), x, strict=True)) for x in out]


def microformat_metadata(pages: DataFrame) -> DataFrame:
    """Metadata from markup attributes as long rows; JSON-LD and OpenGraph are left out.

    A page asked for in an unknown mode gives one row with syntax ``error`` instead.
    """
    known = F.col("metadata_type").isNull() | F.col("metadata_type").isin(*METADATA_MODES)
    wrong = pages.where(~known).select(
        "page_id", F.lit("error").alias("syntax"), F.lit(None).cast("string").alias("item_type"), F.lit("metadata_type").alias("meta_key"), F.col("metadata_type").alias("meta_value")
    )
    read = _over_pages(pages.where(known & readable(pages)).select("page_id", "body"), lambda page, row: page_properties(page), "found", METADATA)
    return read.select("page_id", F.inline("found")).unionByName(wrong)
