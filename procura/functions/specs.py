"""Hardware specs parsed from the ``LABEL: value`` text of a product sheet.

A labelled value starts after the first ``LABEL`` followed by an optional
space, a colon and optional space (labels have no left boundary, so ``VRAM:``
counts as ``RAM:``). It is the shortest non-empty run on one line that is
followed by white space and a stop label with its colon, by white space and a
standalone ``UNIDAD`` (not ``UNIDAD OPTICA``), or by the end of the text.
The model is the shortest text between the earliest standalone ``UNIDAD`` and
the closing ``SIST. MANEJO RAEE`` label; both are required.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.config import (
    MODEL_END_LABEL,
    MODEL_EXCLUDED_SUFFIX,
    MODEL_MARKER,
    PROCESSOR_BRANDS,
    SPEC_LABELS,
    SPEC_STOP_LABELS,
)
from procura.functions.text import rstrip_ws, strip_ws


def _alternation(words: list[str]) -> str:
    return "|".join(re.escape(w) for w in words)


def value_end(stop_labels: list[str] = SPEC_STOP_LABELS) -> str:
    """Lookahead that ends a labelled value."""
    return (
        rf"(?=\s+(?:{_alternation(stop_labels)})\s*:"
        rf"|\s+{MODEL_MARKER}(?!\s+{MODEL_EXCLUDED_SUFFIX})"
        r"|\s*$)"
    )


def labelled_pattern(label: str, stop_labels: list[str] = SPEC_STOP_LABELS) -> str:
    return rf"(?U){re.escape(label)}\s*:\s*(.+?){value_end(stop_labels)}"


def model_pattern() -> str:
    return (
        rf"(?U){MODEL_MARKER}(?!\s+{MODEL_EXCLUDED_SUFFIX})\s+(.+?)"
        rf"\s+{re.escape(MODEL_END_LABEL)}"
    )


def processor_pattern(brands: list[str] = PROCESSOR_BRANDS) -> str:
    return rf"(?iU)^(?:[0-9]+\s*X\s*)?({_alternation(brands)})\s+(.+)$"


def _extract(text: Column, pattern: str) -> Column:
    v = strip_ws(F.regexp_extract(text, pattern, 1))
    return F.when(v != "", v)


def product_category(text: Column) -> Column:
    """Text before the first colon, right-trimmed; NULL when there is none."""
    v = rstrip_ws(F.substring_index(text, ":", 1))
    return F.when(text.contains(":") & (v != ""), v)


def labelled_spec(text: Column, label: str, stop_labels: list[str] = SPEC_STOP_LABELS) -> Column:
    return _extract(text, labelled_pattern(label, stop_labels))


def spec_model(text: Column) -> Column:
    return _extract(text, model_pattern())


def processor_brand(processor: Column, brands: list[str] = PROCESSOR_BRANDS) -> Column:
    v = F.regexp_extract(processor, processor_pattern(brands), 1)
    return F.when(v != "", F.upper(v))


def processor_sku(processor: Column, brands: list[str] = PROCESSOR_BRANDS) -> Column:
    v = strip_ws(F.upper(F.regexp_extract(processor, processor_pattern(brands), 2)))
    return F.when(v != "", v)


def spec_stages(
    column: str,
    labels: dict[str, str] = SPEC_LABELS,
    stop_labels: list[str] = SPEC_STOP_LABELS,
    brands: list[str] = PROCESSOR_BRANDS,
) -> tuple[list[dict[str, Column]], list[str]]:
    """Projections that add the seven spec columns of ``column``, each regex run once.

    Returns the stages and the helper columns to drop after them.
    """
    text = F.col(column)
    raw = {f"_x_{name}": strip_ws(F.regexp_extract(text, labelled_pattern(label, stop_labels), 1))
           for name, label in labels.items()}
    raw["_x_spec_model"] = strip_ws(F.regexp_extract(text, model_pattern(), 1))
    raw["product_category"] = product_category(text)
    values = {name: F.when(F.col(f"_x_{name}") != "", F.col(f"_x_{name}")) for name in [*labels, "spec_model"]}
    processor = F.col("spec_processor")
    split = {
        "spec_processor_brand": processor_brand(processor, brands),
        "spec_processor_sku": processor_sku(processor, brands),
    }
    helpers = [c for c in raw if c.startswith("_x_")]
    return [raw, values, split], helpers


def spec_columns(
    text: Column,
    labels: dict[str, str] = SPEC_LABELS,
    stop_labels: list[str] = SPEC_STOP_LABELS,
    brands: list[str] = PROCESSOR_BRANDS,
) -> dict[str, Column]:
    """All seven spec columns of a normalised description, in table order."""
    processor = labelled_spec(text, labels["spec_processor"], stop_labels)
    return {
        "product_category": product_category(text),
        "spec_processor": processor,
        "spec_processor_brand": processor_brand(processor, brands),
        "spec_processor_sku": processor_sku(processor, brands),
        "spec_ram": labelled_spec(text, labels["spec_ram"], stop_labels),
        "spec_storage": labelled_spec(text, labels["spec_storage"], stop_labels),
        "spec_model": spec_model(text),
    }
