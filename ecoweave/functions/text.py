"""Text column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that scrapers write when a field is missing; they mean SQL NULL.
NULL_LIKE = ("", "N/A", "NA", "Na", "NaN", "None")


def null_if_null_like(c: Column, values=NULL_LIKE) -> Column:
    """NULL when the trimmed text is one of the missing-value markers, else the text."""
    return F.when(F.trim(c).isin(list(values)), F.lit(None)).otherwise(c)


def is_null_like(c: Column, values=NULL_LIKE) -> Column:
    return c.isNull() | F.trim(c).isin(list(values))


def collapse_spaces(c: Column) -> Column:
    """Newlines, tabs and non-breaking spaces become spaces; runs collapse to one; trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(c, "[\\n\\r\\t\\u00A0]", " "), " {2,}", " "))


def title_case(c: Column) -> Column:
    """Upper-case each letter that follows a non-letter (or starts the text), lower-case the rest.

    ``t-shirt`` becomes ``T-Shirt`` (unlike ``initcap``, which only looks at white space).
    The text is cut into alternating letter and non-letter runs and each run is capitalised.
    """
    runs = F.regexp_extract_all(c, F.lit("(\\p{L}+|\\P{L}+)"), 1)
    return F.when(
        c.isNotNull(),
        F.array_join(
            F.transform(runs, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.regexp_extract(t, r"(?s)^.(.*)$", 1)))),
            "",
        ),
    )


def clean_name(c: Column) -> Column:
    """Product title cleaning: white space normalised, then title case."""
    return title_case(collapse_spaces(c))


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def padded_lower(c: Column) -> Column:
    """Lower-cased, trimmed and padded with one space each side, so whole-word rules match."""
    return F.concat(F.lit(" "), F.lower(F.trim(c)), F.lit(" "))


# Added before flooring so that values that are ties in decimal arithmetic but fall just
# below the tie in binary floating point (0.425 stored as 0.42499999...) still round up.
ROUND_NUDGE = 1e-9


def round_half_up(c: Column, places: int) -> Column:
    """``floor(x * 10^places + 0.5 + 1e-9) / 10^places``: half up, robust to binary ties."""
    scale = float(10**places)
    return F.floor(c * F.lit(scale) + F.lit(0.5 + ROUND_NUDGE)) / F.lit(scale)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a lambda over a column).

    Higher-order lambdas re-evaluate outer expressions for every element; binding an
    expensive intermediate (a token array, a parsed struct) through a one-element
    ``transform`` computes it once.
    """
    return F.transform(F.array(value), body)[0]


# Characters that a text and a name inside it must share to be compared.
RUN = 4


def short_runs(text: Column, longest: int = RUN) -> Column:
    """Distinct runs of up to ``longest`` characters of a text, the empty one included."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    runs = F.flatten(F.transform(places, lambda i: F.array(*[F.substring(text, i, F.lit(n)) for n in range(longest + 1)])))
    return F.coalesce(F.array_distinct(runs), F.array().cast("array<string>"))
