"""Derived order attributes and anomaly flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.config import CANCELLED_MARKER, NEGATIVE_TIER, TIER_ORDER, VALUE_TIERS
from procura.functions.dates import start_of_day


def value_tier(amount: Column, tiers=VALUE_TIERS, negative_label: str = NEGATIVE_TIER) -> Column:
    """Tier label of a subtotal; negatives get ``negative_label``; NULL stays NULL."""
    expr = F.when(amount.isNull(), F.lit(None).cast("string")).when(amount < 0, F.lit(negative_label))
    for low, high, label in tiers:
        cond = amount >= low if high is None else (amount >= low) & (amount < high)
        expr = expr.when(cond, F.lit(label))
    return expr


def tier_rank(tier: Column, order: list[str] = TIER_ORDER) -> Column:
    """1-based position of a tier in tier order."""
    return F.array_position(F.array(*[F.lit(t) for t in order]), tier).cast("int")


def is_cancelled(status: Column, marker: str = CANCELLED_MARKER) -> Column:
    return F.coalesce(status.contains(marker), F.lit(False))


def flag_zero_value(subtotal: Column) -> Column:
    return F.coalesce(subtotal == 0, F.lit(True))


def flag_negative_value(subtotal: Column) -> Column:
    return F.coalesce(subtotal < 0, F.lit(False))


def flag_future_date(published: Column, as_of: Column) -> Column:
    """Published strictly after midnight of ``as_of`` (a date column)."""
    return F.coalesce(published > start_of_day(as_of), F.lit(False))


def flag_missing_party(name: Column, ruc: Column) -> Column:
    return name.isNull() & ruc.isNull()
