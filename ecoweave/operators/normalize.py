"""Normalising raw scraped records: names, prices, lists, colours, gender, ids, eligibility.

All of these are column expressions applied to whole tables; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecoweave.functions.composition import NUMBER, strip_ws
from ecoweave.functions.text import NULL_LIKE, clean_name, is_null_like, null_if_null_like, title_case
from ecoweave.operators.classify import category_column, distinct_records
from ecoweave.session import cut_lineage

# Brand aliases: lower-cased printed name -> canonical brand.
DEFAULT_BRAND_ALIASES = {"fenwick": "Fenwick Lane"}

# Colour words recognised in titles (whole words, any case).
COLOR_VOCABULARY = (
    "black", "white", "navy", "ecru", "olive", "rust", "sand", "charcoal", "sage", "lilac",
    "cobalt", "burgundy", "mustard", "stone", "indigo", "oat", "forest green", "dusty pink",
)

# Currency symbols recognised when a price carries no three-letter code.
CURRENCY_SYMBOLS = (("$", "USD"), ("€", "EUR"), ("£", "GBP"))

# The size placeholder option of size pickers.
SIZE_PLACEHOLDER = "select a size"


def conformed_records(items: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Raw records in catalog layout: missing-value markers become NULL, brand aliases mapped."""
    aliases = DEFAULT_BRAND_ALIASES if aliases is None else aliases
    recs = distinct_records(items, "brand_name", "retailer", "product_url", "description", "scraped_at")
    brand = F.trim(F.col("brand_name"))
    mapped = brand
    if aliases:
        m = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k.lower()), F.lit(v))])
        mapped = F.coalesce(F.try_element_at(m, F.lower(brand)), brand)
    return recs.select(
        "record_id",
        null_if_null_like(mapped).alias("brand"),
        null_if_null_like(F.col("retailer")).alias("retailer"),
        null_if_null_like(F.col("product_url")).alias("product_url"),
        null_if_null_like(F.col("description")).alias("description"),
        F.to_date("scraped_at").alias("scraped_date"),
    )


def decode_list(c: Column) -> Column:
    """A printed list of quoted strings as an array; bare text as a one-element array;
    NULL, missing markers and malformed lists as an empty array."""
    v = strip_ws(c)
    inner = F.regexp_extract(v, r"(?s)^\[(.*)\]$", 1)
    quoted = r"""'[^']*'|"[^"]*\""""
    well_formed = inner.rlike(rf"""(?s)^\s*(?:{quoted})(?:\s*,\s*(?:{quoted}))*\s*,?\s*$""")
    elems = F.transform(F.regexp_extract_all(inner, F.lit(f"({quoted})"), 1), lambda x: F.substring(x, 2, F.length(x) - 2))
    empty = F.array().cast("array<string>")
    return (
        F.when(is_null_like(c), empty)
        .when(v.startswith("[") & v.endswith("]"), F.when(strip_ws(inner) == "", empty).when(well_formed, elems).otherwise(empty))
        .when(v.startswith("[") | v.endswith("]"), empty)
        .otherwise(F.array(v))
    )


def decoded_collections(items: DataFrame) -> DataFrame:
    recs = distinct_records(items, "color_text", "size_text", "image_text")
    return recs.select(
        "record_id",
        decode_list(F.col("color_text")).alias("colors"),
        decode_list(F.col("size_text")).alias("sizes"),
        decode_list(F.col("image_text")).alias("images"),
    )


def normalize_sizes(sizes: Column) -> Column:
    """Drop the placeholder, cut stock notes after ' - ', trim, drop empties; order kept."""
    kept = F.filter(sizes, lambda s: F.lower(strip_ws(s)) != SIZE_PLACEHOLDER)
    cut = F.transform(kept, lambda s: strip_ws(F.substring_index(s, " - ", 1)))
    return F.filter(cut, lambda s: s != "")


def size_lists(items: DataFrame) -> DataFrame:
    recs = distinct_records(items, "size_text")
    return recs.select("record_id", normalize_sizes(decode_list(F.col("size_text"))).alias("sizes"))


def clean_names(items: DataFrame) -> DataFrame:
    return distinct_records(items, "display_name").select("record_id", clean_name(F.col("display_name")).alias("name"))


def parse_price(c: Column) -> tuple[Column, Column]:
    """(amount decimal(12,2), currency) from price text; the last listed number wins."""
    nums = F.regexp_extract_all(c, F.lit(f"({NUMBER})"), 1)
    last = F.try_element_at(nums, F.lit(-1))
    has = F.coalesce(F.size(nums) > 0, F.lit(False))
    amount = F.when(has, F.regexp_replace(last, ",", ".").try_cast("decimal(12,2)"))
    code = F.regexp_extract(c, r"(?<![A-Za-z])([A-Z]{3})(?![A-Za-z])", 1)
    sym = F.coalesce(*[F.when(F.instr(c, s) > 0, F.lit(cur)) for s, cur in CURRENCY_SYMBOLS])
    currency = F.when(has, F.when(code != "", code).otherwise(sym))
    return amount, currency


def parsed_prices(items: DataFrame) -> DataFrame:
    recs = distinct_records(items, "price_text")
    amount, currency = parse_price(F.col("price_text"))
    return recs.select("record_id", amount.alias("amount"), currency.alias("currency"))


def title_color(name: Column, vocabulary=COLOR_VOCABULARY) -> Column:
    """The vocabulary colour starting earliest in the title (longer first on a tie), else Unknown."""
    alts = "|".join(sorted(vocabulary, key=lambda w: (-len(w), w)))
    hit = F.regexp_extract(F.lower(name), rf"(?<![\p{{L}}\p{{N}}_])({alts})(?![\p{{L}}\p{{N}}_])", 1)
    return F.when(F.coalesce(hit, F.lit("")) != "", title_case(hit)).otherwise(F.lit("Unknown"))


def title_colors(garments: DataFrame) -> DataFrame:
    return garments.select("clothing_id", title_color(F.col("display_name")).alias("color"))


def https_url(c: Column) -> Column:
    return F.when(c.startswith("//"), F.concat(F.lit("https:"), c)).otherwise(c)


def color_image_pairs(garments: DataFrame) -> DataFrame:
    """Colour and image paired by position; the first image when images run out."""
    g = garments.select("clothing_id", "image_urls", F.posexplode("colors").alias("position", "color"))
    url = F.coalesce(F.try_element_at("image_urls", F.col("position") + 1), F.try_element_at("image_urls", F.lit(1)))
    return g.select("clothing_id", F.col("position").cast("int").alias("position"), "color", https_url(url).alias("url"))


def gender_from_text(c: Column) -> Column:
    """Four-way gender by substring: women, men, kid in that order, else Unisex; NULL is Unknown."""
    low = F.lower(c)
    return (
        F.when(c.isNull(), "Unknown")
        .when(F.instr(low, "women") > 0, "Women")
        .when(F.instr(low, "men") > 0, "Men")
        .when(F.instr(low, "kid") > 0, "Kids")
        .otherwise("Unisex")
    )


def gender_labels(garments: DataFrame) -> DataFrame:
    return garments.select("clothing_id", gender_from_text(F.col("display_name")).alias("gender"))


def gender_two_way(c: Column) -> Column:
    """Two-way gender for sites without a unisex line: Men when the text has ``Men`` (as
    printed) and no ``women`` in any case, else Women; NULL is Unknown."""
    return (
        F.when(c.isNull(), "Unknown")
        .when((F.instr(c, "Men") > 0) & (F.instr(F.lower(c), "women") == 0), "Men")
        .otherwise("Women")
    )


def gender_from_url(url: Column) -> Column:
    """Gender from a product URL path: ``women`` is tested before ``men`` (which it
    contains); a URL naming neither is Women, the shop default."""
    low = F.lower(url)
    return F.when(url.isNull(), "Unknown").when(F.instr(low, "women") > 0, "Women").when(F.instr(low, "men") > 0, "Men").otherwise("Women")


def two_way_gender_labels(garments: DataFrame) -> DataFrame:
    """Two-way gender from the title and gender from the URL, per product."""
    return garments.select(
        "clothing_id",
        gender_two_way(F.col("display_name")).alias("title_gender"),
        gender_from_url(F.col("product_url")).alias("url_gender"),
    )


def description_sentences(garments: DataFrame) -> DataFrame:
    """Descriptions cut into sentences at full stops, one row per non-empty sentence.

    A full stop ends a sentence when white space or the end of the text follows it, so
    decimals (``2.5 cm``) stay whole; sentences are trimmed with white space collapsed.
    """
    parts = F.split(F.coalesce(F.col("description"), F.lit("")), r"\.(?=\s|$)")
    cleaned = F.filter(F.transform(parts, lambda x: strip_ws(F.regexp_replace(x, r"\s+", " "))), lambda x: x != "")
    return garments.select("clothing_id", F.posexplode(cleaned).alias("_i", "sentence")).select(
        "clothing_id", (F.col("_i") + 1).cast("int").alias("position"), "sentence"
    )


def slug(c: Column) -> Column:
    """Words of a text joined by '-' (runs of anything but letters and digits collapse)."""
    return F.regexp_replace(F.regexp_replace(strip_ws(c), r"[^\p{L}\p{N}]+", "-"), r"^-+|-+$", "")


def slug_product_ids(garments: DataFrame) -> DataFrame:
    """Per product and colour, an id built as ``retailer-name-colour`` (lower-cased retailer,
    words of the title and colour as printed, joined by '-'), for sources whose records carry
    no scrape date.  ``clash`` marks ids that more than one product-colour pair shares."""
    v = garments.select("clothing_id", "retailer", "display_name", F.explode_outer(F.array_distinct("colors")).alias("color"))
    sid = F.concat_ws("-", F.lower(slug(F.col("retailer"))), slug(F.col("display_name")), slug(F.col("color")))
    out = v.select("clothing_id", "color", F.regexp_replace(sid, "-{2,}", "-").alias("slug_id"))
    # Counted with a (map-side combined) aggregate and joined back, so an id shared by many
    # rows is not gathered into one task.
    shared = out.groupBy("slug_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return out.join(shared.select("slug_id", F.lit(True).alias("_shared")), "slug_id", "left").select(
        "clothing_id", "color", "slug_id", F.coalesce(F.col("_shared"), F.lit(False)).alias("clash")
    )


def color_variants(garments: DataFrame) -> DataFrame:
    """One row per distinct colour of each product (one NULL-colour row when it has none)."""
    return garments.select(
        "clothing_id", F.explode_outer(F.array_distinct("colors")).alias("color"), "display_name", "brand_name", "price"
    )


def first_record_per_url(items: DataFrame) -> DataFrame:
    """The record with the smallest record_id per product URL.

    ``min(struct(record_id, ...))`` is an ordinary aggregate, so it is pre-aggregated on the
    map side and a URL scraped very often costs one partial row per task, not a sort.
    """
    first = F.min(F.struct("record_id", "scraped_at", "brand_name"))
    return (
        items.filter(F.col("product_url").isNotNull())
        .groupBy("product_url")
        .agg(first.alias("_f"))
        .select("product_url", F.col("_f.record_id").alias("record_id"), F.col("_f.scraped_at").alias("scraped_at"), F.col("_f.brand_name").alias("brand_name"))
    )


def brand_code(brand: Column) -> Column:
    return F.upper(F.regexp_replace(brand, "[^A-Za-z0-9]", ""))


def ranked_within_groups(df: DataFrame, keys: list[str], order: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos``: the 0-based position of each row within its ``keys`` group when
    ordered by ``order`` (unique within a group).

    Exact for groups of any size: rows are range-partitioned on (keys, order), so a group
    holding a large share of the rows is spread over consecutive partitions instead of one
    task; each row's position is its rank inside its partition plus the number of rows of
    its group in earlier partitions (a small per-partition count table).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(order)).withColumn("_pid", F.spark_partition_id())
    # Both uses below must see the same partitions, which a second sampling of the ranges may change.
    ranged = cut_lineage(ranged)
    local = F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(order)) - 1
    ranked = ranged.withColumn("_local", local)
    counts = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = counts.select("_pid", *keys, before.alias("_offset"))
    return ranked.join(offsets, ["_pid", *keys]).withColumn("_pos", F.col("_local") + F.col("_offset")).drop("_pid", "_local", "_offset")


def ids_for_first_records(firsts: DataFrame) -> DataFrame:
    """clothing_id for first records (product_url, scraped_at, brand_name, ...)."""
    d = F.date_format("scraped_at", "yyyyMMdd")
    b = brand_code(F.col("brand_name"))
    keyed = firsts.filter(F.col("brand_name").isNotNull()).select("product_url", "record_id", d.alias("_d"), b.alias("_b"))
    ranked = ranked_within_groups(keyed, ["_d", "_b"], "product_url")
    return ranked.select("product_url", "record_id", F.concat("_d", "_b", F.format_string("%04d", F.col("_pos"))).alias("clothing_id"))


def assign_product_ids(items: DataFrame) -> DataFrame:
    """clothing_id = scrape day (yyyyMMdd) + brand code + 0-based rank of the URL that day.

    Products are URLs taken from their first record that names a brand.  The rank is a ``row_number`` per
    (day, brand) ordered by URL.
    """
    return ids_for_first_records(first_record_per_url(items.filter(F.col("brand_name").isNotNull())))


def eligibility_reason(material_text: Column, category: Column) -> Column:
    """Why a record cannot enter the catalog, or NULL when it can."""
    return (
        F.when(is_null_like(material_text), "no composition text")
        .when(F.instr(material_text, "%") == 0, "composition without %")
        .when(material_text.startswith("Lid: ") | material_text.startswith("Case"), "not clothing")
        .when(F.trim(material_text) == "OUTER SHELL", "bare OUTER SHELL")
        .when(category == "other", "category other")
    )


def eligible_records(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct records with their category and eligibility reason; kept ones have none."""
    recs = distinct_records(items, "material_text", "display_name")
    cat = category_column(F.col("display_name"), rules)
    return (
        recs.select("record_id", "material_text", cat.alias("category"))
        .withColumn("reason", eligibility_reason(F.col("material_text"), F.col("category")))
        .filter(F.col("reason").isNull())
    )


__all__ = [
    "conformed_records",
    "decoded_collections",
    "size_lists",
    "clean_names",
    "parsed_prices",
    "title_colors",
    "color_image_pairs",
    "gender_labels",
    "color_variants",
    "first_record_per_url",
    "assign_product_ids",
    "eligible_records",
    "NULL_LIKE",
]
