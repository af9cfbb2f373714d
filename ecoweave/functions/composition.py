"""Column expressions that turn free-text composition into structured arrays.

Each record's text is parsed inside its own row with higher-order array functions
(``transform``, ``filter``, ``aggregate``), so segmenting and item parsing are map-only:
no shuffle, no Python, and a record never depends on another record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecoweave.functions.text import let

# Part names of segments that describe extras rather than the garment itself.
ANCILLARY_PARTS = ("other", "other materials", "additional material", "others", "microcontent")

# A percentage: digits with an optional decimal part written with '.' or ','.
NUMBER = r"\d+(?:[.,]\d+)?"

SEGMENT_TYPE = "array<struct<part:string,body:string>>"


def strip_ws(c: Column) -> Column:
    """Trim any white space (including tabs, carriage returns and no-break spaces)."""
    return F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", "")


def to_number(c: Column) -> Column:
    """Text number with '.' or ',' as decimal separator, as double."""
    return F.regexp_replace(c, ",", ".").try_cast("double")


def _after_colon(s: Column) -> Column:
    return F.regexp_extract(s, r"(?s)^[^:]*:(.*)$", 1)


def joined_segments(text: Column) -> Column:
    """Run-together text such as ``Shell: Cotton 60%, Polyester 40%Lining: Polyester 100%``.

    The text is cut after every '%' that is directly followed by a letter.  A segment
    ``Title: rest`` gives (Title, rest); a segment without ':' is part ``All`` when it is the
    only one, else ``Part<n>`` by its 1-based position.
    """
    def build(segs):
        n = F.size(segs)
        return F.transform(
            segs,
            lambda s, i: F.when(
                F.instr(s, ":") > 0,
                F.struct(strip_ws(F.substring_index(s, ":", 1)).alias("part"), strip_ws(_after_colon(s)).alias("body")),
            ).otherwise(
                F.struct(
                    F.when(n == 1, F.lit("All")).otherwise(F.concat(F.lit("Part"), (i + 1).cast("string"))).alias("part"),
                    strip_ws(s).alias("body"),
                )
            ),
        )

    return let(F.split(text, r"(?<=%)(?=\p{L})"), build)


def _is_heading(x: Column) -> Column:
    return (F.instr(x, "%") == 0) & (x == F.upper(x)) & x.rlike(r"\p{L}")


def headed_segments(text: Column) -> Column:
    """Line-broken text with upper-case headings (``SHELL\\n60% COTTON\\n...``).

    Footnotes from ``* EXCLUSIVE OF`` or ``* EXCEPT`` to the end are cut.  A heading line
    starts a part; following lines holding '%' form its body, joined by ', '.  Lines before
    the first heading belong to part ``All``.  Headings with no '%' line under them describe
    no material and give no segment.
    """
    cut = F.regexp_replace(text, r"(?s)\* (?:EXCLUSIVE OF|EXCEPT).*$", "")
    lines = F.filter(F.transform(F.split(cut, "\n"), strip_ws), lambda x: x != "")
    empty = F.array().cast("array<struct<part:string,body:array<string>>>")

    def step(acc, x):
        last = F.try_element_at(acc, F.lit(-1))
        appended = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(F.struct(last["part"].alias("part"), F.concat(last["body"], F.array(x)).alias("body"))),
        )
        return (
            F.when(_is_heading(x), F.concat(acc, F.array(F.struct(x.alias("part"), F.array().cast("array<string>").alias("body")))))
            .when(
                F.instr(x, "%") > 0,
                F.when(F.size(acc) == 0, F.array(F.struct(F.lit("All").alias("part"), F.array(x).alias("body")))).otherwise(
                    appended
                ),
            )
            .otherwise(acc)
        )

    built = F.aggregate(lines, empty, step)
    return F.transform(
        F.filter(built, lambda s: F.size(s["body"]) > 0),
        lambda s: F.struct(s["part"].alias("part"), F.array_join(s["body"], ", ").alias("body")),
    )


def segments(text: Column) -> Column:
    """Part segments of any composition text: headed when it has line breaks, else joined."""
    return F.when(F.instr(text, "\n") > 0, headed_segments(text)).otherwise(joined_segments(text))


def numbered(segs: Column) -> Column:
    """Attach the 1-based ``seq`` to each segment."""
    return F.transform(segs, lambda s, i: F.struct((i + 1).alias("seq"), s["part"].alias("part"), s["body"].alias("body")))


def drop_ancillary(segs: Column, names=ANCILLARY_PARTS) -> Column:
    """Remove segments whose part names an extra (``Other materials``, ``Microcontent``...)."""
    return F.filter(segs, lambda s: ~F.lower(strip_ws(s["part"])).isin(list(names)))


def parse_items(body: Column) -> Column:
    """Items of a segment body: split at ', ' or ';', each ``name NN%`` or ``NN% name``.

    An item is valid when it holds exactly one number followed by '%' and a non-empty name
    (the text after the number, else the text before it).
    """
    items = F.transform(F.split(body, ", |;"), strip_ws)

    def parse(it, i):
        nums = F.regexp_extract_all(it, F.lit(f"({NUMBER})%"), 1)
        after = strip_ws(F.regexp_extract(it, f"(?s){NUMBER}%(.*)$", 1))
        before = strip_ws(F.regexp_extract(it, f"(?s)^(.*?){NUMBER}%", 1))
        name = F.lower(F.when(after != "", after).otherwise(before))
        ok = (F.size(nums) == 1) & (name != "")
        return F.struct(
            (i + 1).alias("position"),
            name.alias("raw_material"),
            to_number(F.try_element_at(nums, F.lit(1))).alias("percentage"),
            ok.alias("ok"),
        )

    return F.transform(items, parse)


def composition_items(text: Column) -> Column:
    """All (seq, part, items) of a text after dropping ancillary segments."""
    segs = drop_ancillary(numbered(segments(text)))
    return F.transform(
        segs, lambda s: F.struct(s["seq"].alias("seq"), s["part"].alias("part"), parse_items(s["body"]).alias("items"))
    )


def all_items_ok(parsed: Column) -> Column:
    """True when every item of every segment parsed, and there is at least one segment."""
    return (F.size(parsed) > 0) & F.forall(parsed, lambda s: F.forall(s["items"], lambda it: it["ok"]))


def delimited_pieces(text: Column) -> Column:
    """``60% cotton / 40% polyester`` style lists as (position, name, pct), 1-based.

    Split at ' / ', ' + ', ', ', ' - ', '; ', ' and ', and inside a piece before a number that
    follows a name.  Pieces with exactly one number and a non-empty name are kept.
    """
    pieces = F.split(text, r" / | \+ |, | - |; | and ")
    # A piece holding several numbers is cut again: before each number that follows a name
    # (``60% cotton 40% wool``), or after each percentage followed by a name when the piece
    # starts with a name (``cotton 60% wool 40%``).
    finer = F.flatten(
        F.transform(
            pieces,
            lambda p: F.when(
                F.size(F.regexp_extract_all(p, F.lit(f"({NUMBER})"), 1)) > 1,
                F.when(F.trim(p).rlike(r"^\d"), F.split(p, r"(?<=\p{L})\s+(?=\d)")).otherwise(
                    F.split(p, r"(?<=%)\s+(?=\p{L})")
                ),
            ).otherwise(F.array(p)),
        )
    )
    parsed = F.transform(
        finer,
        lambda p: F.struct(
            F.lower(
                strip_ws(F.regexp_replace(F.regexp_replace(p, f"{NUMBER}|%", " "), r"\s+", " "))
            ).alias("name"),
            to_number(F.try_element_at(F.regexp_extract_all(p, F.lit(f"({NUMBER})"), 1), F.lit(1))).alias("pct"),
            F.size(F.regexp_extract_all(p, F.lit(f"({NUMBER})"), 1)).alias("n_numbers"),
        ),
    )
    kept = F.filter(parsed, lambda x: (x["n_numbers"] == 1) & (x["name"] != ""))
    return F.transform(kept, lambda x, i: F.struct((i + 1).alias("position"), x["name"].alias("name"), x["pct"].alias("pct")))


# Words after which the material name takes one more word (``organic cotton``).
QUALIFIER_WORDS = ("organic", "recycled", "tencel™")


def scan_percent_tokens(text: Column) -> Column:
    """``NN% word`` tokens of free text, kept while their running total stays at most 100.

    Returns ``struct(total, met, materials array<struct<position, material, pct>>)``; a repeated
    material adds to the total but is listed once, at its first position.  ``met`` also adds up the
    tokens that are not kept.  Totals use
    decimal arithmetic so that 33.3 + 33.3 + 33.4 is exactly 100.
    """
    t = F.lower(text)
    t = F.regexp_replace(t, "organically", "organic")
    t = F.regexp_replace(t, r"\b(?:solvent|grown)\b", "")
    t = F.regexp_replace(t, r"[\p{P}&&[^%.,]]", "")
    t = F.regexp_replace(t, r"(?<!\d)[.,]|[.,](?!\d)", "")
    pct_re = f"^{NUMBER}%$"

    def candidates(tokens):
        n = F.size(tokens)

        def candidate(i):
            tok = F.try_element_at(tokens, i + 1)
            nxt = F.try_element_at(tokens, i + 2)
            nxt2 = F.try_element_at(tokens, i + 3)
            material = F.when(
                F.lower(nxt).isin(list(QUALIFIER_WORDS)) & nxt2.isNotNull(), F.concat_ws(" ", nxt, nxt2)
            ).otherwise(nxt)
            ok = tok.rlike(pct_re) & nxt.isNotNull() & ~nxt.rlike(pct_re)
            return F.when(
                ok,
                F.struct(
                    material.alias("material"),
                    F.regexp_replace(F.regexp_replace(tok, "%", ""), ",", ".").cast("decimal(12,4)").alias("pct"),
                ),
            )

        return F.filter(F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), candidate), lambda x: x.isNotNull())

    tokens = F.filter(F.split(strip_ws(t), r"\s+"), lambda x: x != "")
    cands = F.coalesce(let(tokens, candidates), F.array().cast("array<struct<material:string,pct:decimal(12,4)>>"))
    init = F.struct(
        F.lit(0).cast("decimal(14,4)").alias("total"),
        F.lit(0).cast("decimal(14,4)").alias("met"),
        F.lit(False).alias("stop"),
        F.array().cast("array<struct<material:string,pct:decimal(12,4)>>").alias("out"),
    )

    def step(acc, c):
        new_total = (acc["total"] + c["pct"]).cast("decimal(14,4)")
        met = (acc["met"] + c["pct"]).cast("decimal(14,4)").alias("met")
        stop = acc["stop"] | (new_total > 100)
        seen = F.exists(acc["out"], lambda o: o["material"] == c["material"])
        return F.when(stop, F.struct(acc["total"].alias("total"), met, F.lit(True).alias("stop"), acc["out"].alias("out"))).otherwise(
            F.struct(
                new_total.alias("total"),
                met,
                F.lit(False).alias("stop"),
                F.when(seen, acc["out"]).otherwise(F.concat(acc["out"], F.array(c))).alias("out"),
            )
        )

    found = lambda res: F.struct(
        res["total"].cast("double").alias("total"),
        res["met"].cast("double").alias("met"),
        F.transform(
            res["out"],
            lambda o, i: F.struct((i + 1).alias("position"), o["material"].alias("material"), o["pct"].cast("double").alias("pct")),
        ).alias("materials"),
    )
    return let(F.aggregate(cands, init, step), found)
