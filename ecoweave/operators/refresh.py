"""Bringing newly read material impacts into the material table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecoweave.functions.text import lower_trim
from ecoweave.operators.pages import MATERIAL_INDEX_METRICS, latest_per_url, material_index_values

IMPACTS = [name for _, name in MATERIAL_INDEX_METRICS]


def latest_readings(pages: DataFrame) -> DataFrame:
    """Impacts per material of stored index pages, from the latest fetch: ``name`` (trimmed, lower-cased) and the impacts."""
    rows = latest_per_url(material_index_values(pages))
    latest = F.max_by(F.struct(*IMPACTS), F.struct("fetched_at", "page_id"))
    return rows.groupBy(lower_trim(F.col("material")).alias("name")).agg(latest.alias("new")).select("name", "new.*")


def refreshed_materials(materials: DataFrame, readings: DataFrame) -> DataFrame:
    """The material table with the impacts of ``latest_readings``; a null reading keeps the stored value.

    No material is added or removed, and applying the same readings again changes nothing."""
    new = readings.select("name", *[F.col(x).alias(f"new_{x}") for x in IMPACTS])
    rows = materials.join(new, lower_trim(materials["material_id"]) == F.col("name"), "left")
    return rows.select(*[F.coalesce(f"new_{x}", x).alias(x) if x in IMPACTS else F.col(x) for x in materials.columns])


def unknown_materials(materials: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of materials that the material table doesn't have."""
    return readings.join(materials.select(lower_trim(F.col("material_id")).alias("name")), "name", "left_anti")


def changed_materials(old: DataFrame, new: DataFrame) -> DataFrame:
    """``material_id`` of the rows in which two versions of the material score table differ."""
    same = F.lit(True)
    for name in old.columns:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    both = old.alias("old").join(new.alias("new"), F.col("old.material_id") == F.col("new.material_id"))
    return both.where(~same).select("old.material_id")
