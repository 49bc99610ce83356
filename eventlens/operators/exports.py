"""CSV exports of whole tables for analysts and other systems.

The catalog keeps all its columns, with double quotes turned into
apostrophes in the free-text columns people paste into; the selection log
keeps one row per id; accounts export only their id and creation time.
Quoting itself is standard (RFC 4180), done by the CSV writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.activity import distinct_selections

# Catalog text columns in which '"' is replaced by an apostrophe on export.
QUOTE_SWAPPED_COLUMNS = ["title", "short_description", "speaker", "description", "ticketed_event_instructions"]
SELECTION_EXPORT_COLUMNS = ["id", "user_id", "event_id", "date_selected", "selection_type", "selection_source"]


def catalog_export(catalog: DataFrame) -> DataFrame:
    return catalog.select(*[F.translate(F.col(c), '"', "'").alias(c) if c in QUOTE_SWAPPED_COLUMNS else F.col(c)
                            for c in catalog.columns])


def selections_export(selections: DataFrame) -> DataFrame:
    return distinct_selections(selections).select(*SELECTION_EXPORT_COLUMNS)


def accounts_export(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "created_at")


def export_frames(catalog: DataFrame, selections: DataFrame, accounts: DataFrame) -> dict[str, DataFrame]:
    return {"catalog": catalog_export(catalog), "selections": selections_export(selections),
            "accounts": accounts_export(accounts)}
