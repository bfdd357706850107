"""Check identifiers used to name sample folders, and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLUG_JOINER = " for checks for "
SLUG_TAIL = "_for_checks_for_"
# Runs of characters other than Unicode letters, decimal digits and "_".
NON_WORD_RUN = r"[^\p{L}\p{Nd}_]+"


def check_slug(asset: Column | str, check_name: Column, dataset: Column) -> Column:
    """``{asset}_{name} for checks for {dataset}`` with non-word runs made ``_``.

    Letters keep their case and accents. A null name or dataset gives null.
    """
    asset_col = F.lit(asset) if isinstance(asset, str) else asset
    text = F.concat(asset_col, F.lit("_"), check_name, F.lit(SLUG_JOINER), dataset)
    return F.regexp_replace(text, NON_WORD_RUN, "_")


def restore_check_name(slug: Column, asset: str = "quality_scan") -> tuple[Column, Column]:
    """Reverse :func:`check_slug`: (restored name, table name).

    The asset prefix is removed; the table is the text after the last
    ``_for_checks_for_`` (null if absent); the name is the text before it with
    underscores made spaces and surrounding spaces trimmed.
    """
    rest = F.regexp_replace(slug, "^" + asset + "_", "")
    has_tail = F.instr(rest, SLUG_TAIL) > 0
    table = F.when(has_tail, F.substring_index(rest, SLUG_TAIL, -1))
    head = F.when(
        has_tail,
        rest.substr(F.lit(1), F.length(rest) - F.length(table) - F.lit(len(SLUG_TAIL))),
    ).otherwise(rest)
    name = F.trim(F.translate(head, "_", " "))
    return name, table
