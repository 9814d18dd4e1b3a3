"""Row-level cleaning of export lines: parse, normalise, derive, flag, filter, specs, dedup.

Every step is a ``DataFrame -> DataFrame`` function built from column
expressions, so a chain of steps is one fused projection in the plan. The only
shuffle of a transform is the keep-last deduplication, an aggregation with
map-side combine (``max_by``), so a hot order id cannot overload one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from procura import config as C
from procura.functions import attributes as A
from procura.functions.dates import day_first_fields, iso_fields, timestamp_of
from procura.functions.numbers import amount_of, canonical_number, whole_of
from procura.functions.specs import spec_stages
from procura.functions.text import null_tokens, strip_ws
from procura.operators.joins import join_small
from procura.sources.catalog import file_catalog

# File order of export lines: landing time, then file id, then line number.
FILE_ORDER = ("_landed_at", "file_id", "line_no")
# A number of its own for each stored line, by which whole lines are found again.
LINE_NUMBER = "_line_number"
# Bitmaps of line numbers (4 kB each, for 32,768 lines) that may be sent to every task.
MAX_BITMAPS = 1 << 14


def export_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Raw lines with their file's attributes, export "no value" tokens nulled.

    Adds ``_source_file``, ``_landed_at``, ``_decimal_style`` and whether the
    file's header has the price and category columns (``_has_unit_price_pen``,
    ``_has_category``), and ``_position``, a number that follows file order.
    Only lines of readable files are kept.
    """
    cat = file_catalog(files).where(F.col("reader").isNotNull()).select(
        "file_id",
        F.col("file_name").alias("_source_file"),
        F.col("landed_at").alias("_landed_at"),
        F.col("decimal_style").alias("_decimal_style"),
        "_has_unit_price_pen",
        "_has_category",
        # A window over the catalogue, one short row per file; not run unless a job uses positions.
        F.row_number().over(Window.orderBy("landed_at", "file_id")).alias("_file_position"),
    )
    lines = rows.select("file_id", "line_no", *[null_tokens(F.col(c)).alias(c) for c in C.RAW_COLUMNS])
    position = F.col("_file_position").cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col("line_no")
    return join_small(spread(lines), cat, "file_id").withColumn("_position", position.cast("decimal(38,0)")).drop("_file_position")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one task per core.

    A large scan already has many splits and is returned as it is; a scan of
    few row groups is spread round-robin so parsing is not confined to them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(str(as_of)).cast("date")


def staged(df: DataFrame, *stages: dict[str, Column], drop: list[str] = ()) -> DataFrame:
    """Apply projections one after another, then drop helper columns.

    Spark does not collapse a projection into the next when that would repeat
    an expensive expression, so each stage's values are computed once per row.
    """
    for stage in stages:
        df = df.withColumns(stage)
    return df.drop(*drop) if drop else df


def parse_values(df: DataFrame, style: Column | None = None) -> DataFrame:
    """Parse dates, amounts and whole numbers and normalise the free-text columns."""
    style = F.col("_decimal_style") if style is None else style
    numeric = [*C.MONEY_COLUMNS, *C.INTEGER_COLUMNS]
    trimmed = {f"_s_{c}": strip_ws(F.col(c)) for c in [*numeric, *C.DATE_COLUMNS]}
    first = {f"_n_{c}": canonical_number(F.col(f"_s_{c}"), style, trimmed=True) for c in numeric}
    first |= {f"_u_{c}": F.upper(strip_ws(F.col(c))) for c in C.TEXT_COLUMNS}
    first |= {f"_d_{c}": day_first_fields(F.col(f"_s_{c}")) for c in C.DATE_COLUMNS}
    first |= {f"_i_{c}": iso_fields(F.col(f"_s_{c}")) for c in C.DATE_COLUMNS}
    second = {}
    final = {c: amount_of(F.col(f"_n_{c}")) for c in C.MONEY_COLUMNS}
    final |= {c: whole_of(F.col(f"_n_{c}"), t) for c, t in C.INTEGER_COLUMNS.items()}
    final |= {c: timestamp_of(F.col(f"_d_{c}"), F.col(f"_i_{c}")) for c in C.DATE_COLUMNS}
    final |= {c: F.when(~F.col(f"_u_{c}").isin(C.TEXT_PLACEHOLDERS), F.col(f"_u_{c}")) for c in C.TEXT_COLUMNS}
    helpers = [*trimmed, *first]
    return staged(df, trimmed, first, final, drop=helpers)


def derive_attributes(df: DataFrame) -> DataFrame:
    """Calendar columns of the publication date, value tier and cancellation status."""
    p = F.col("published_date")
    return df.withColumns({
        "order_year": F.year(p).cast("int"),
        "order_month": F.month(p).cast("int"),
        "order_quarter": F.quarter(p).cast("int"),
        "order_ym": F.date_format(p, "yyyy-MM"),
        "value_tier": A.value_tier(F.col("subtotal_pen")),
        "is_cancelled": A.is_cancelled(F.col("order_status")),
    })


def flag_anomalies(df: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """The five anomaly flags; none is ever NULL and no row is dropped."""
    sub = F.col("subtotal_pen")
    return df.withColumns({
        "flag_zero_value": A.flag_zero_value(sub),
        "flag_negative_value": A.flag_negative_value(sub),
        "flag_future_date": A.flag_future_date(F.col("published_date"), _as_date(as_of)),
        "flag_missing_supplier": A.flag_missing_party(F.col("supplier_name"), F.col("supplier_ruc")),
        "flag_missing_entity": A.flag_missing_party(F.col("entity_name"), F.col("entity_ruc")),
    })


def price_test(df: DataFrame) -> Column:
    """Priced line: unit price present and not zero (skipped if the header lacks the column)."""
    has = F.col("_has_unit_price_pen") if "_has_unit_price_pen" in df.columns else F.lit(True)
    p = F.col("unit_price_pen")
    return ~has | (p.isNotNull() & (p != 0))


def category_test(df: DataFrame, categories: list[str] = C.COMPUTING_CATEGORIES) -> Column:
    """Computing category, exact after normalisation (skipped if the header lacks it)."""
    has = F.col("_has_category") if "_has_category" in df.columns else F.lit(True)
    return ~has | F.coalesce(F.col("category").isin(categories), F.lit(False))


def keep_priced_computing(df: DataFrame, categories: list[str] = C.COMPUTING_CATEGORIES) -> DataFrame:
    return df.where(price_test(df) & category_test(df, categories))


def add_specs(df: DataFrame) -> DataFrame:
    """The seven spec columns parsed from the normalised product description."""
    stages, helpers = spec_stages("product_description")
    return staged(df, *stages, drop=helpers)


def keep_last(df: DataFrame, keys: list[str], order: list[str] | tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """Keep, per key, the row that is last in ``order``; NULL keys form one group.

    A ``row_number() == 1`` window, which Spark plans as a partial group limit
    before the shuffle and a final one after it: each map task sends at most
    one row per key, so a hot key cannot overload a reducer, and the result
    does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def pick_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines whose ``_line_number`` is among the ``chosen`` ones.

    The chosen numbers travel to the lines as bitmaps, so whole lines are neither
    shuffled nor sorted, unless there are too many bitmaps to broadcast.
    """
    number = F.col(LINE_NUMBER) + 1
    part, bit = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    maps = chosen.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    if lines.select(part).distinct().count() <= MAX_BITMAPS:
        maps = F.broadcast(maps)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return lines.withColumn("_part", part).join(maps, "_part").where(held).drop("_part", "_bits")


def last_lines(lines: DataFrame, keys: list[str], order: list[str] | tuple[str, ...] = FILE_ORDER) -> DataFrame:
    """``keep_last`` for whole lines: numbered ones are told apart by their keys and order alone, then picked."""
    if LINE_NUMBER not in lines.columns:
        return keep_last(lines, keys, order)
    slim = lines.select(LINE_NUMBER, *dict.fromkeys([*keys, *order]))
    return pick_lines(lines, keep_last(slim, keys, order).select(LINE_NUMBER))


def clean_lines(lines: DataFrame, as_of=C.DEFAULT_AS_OF, keep_raw_dates: bool = False) -> DataFrame:
    """Parse, normalise, derive and flag every line (one output row per input row).

    With ``keep_raw_dates`` the raw date texts stay as ``_raw_<column>`` for
    counting parse failures later.
    """
    if keep_raw_dates:
        lines = lines.withColumns({f"_raw_{c}": F.col(c) for c in C.DATE_COLUMNS})
    return flag_anomalies(derive_attributes(parse_values(lines)), as_of)


def with_lineage(df: DataFrame, run_time, version: str = C.PIPELINE_VERSION) -> DataFrame:
    rt = run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp")
    return df.withColumns({"_extracted_at": rt, "_pipeline_version": F.lit(version)})


def to_order_table(df: DataFrame) -> DataFrame:
    """Conform to the stored order schema: known columns in order, absent ones as typed NULLs."""
    have = set(df.columns)
    return df.select(*[
        (F.col(c) if c in have else F.lit(None)).cast(C.ORDER_TYPES[c]).alias(c) for c in C.ORDER_COLUMNS
    ])


def default_run_time(as_of) -> dt.datetime:
    """Run time used when none is given: midnight UTC of ``as_of``."""
    d = dt.date.fromisoformat(str(as_of)[:10])
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def transform_orders(lines: DataFrame, as_of=C.DEFAULT_AS_OF, run_time=None, extra: list[str] = (),
                     cleaned: bool = False) -> DataFrame:
    """Clean, type, flag, filter, parse specs and deduplicate lines into one row per order.

    ``lines`` are export lines as :func:`export_lines` gives them, all treated as
    one batch (or, with ``cleaned``, their :func:`clean_lines` form, whose
    future-date flag is then recomputed for ``as_of``). The last kept line of
    each order in file order wins. ``extra`` columns (such as ``file_id``) are
    carried along after the table columns.
    """
    run_time = default_run_time(as_of) if run_time is None else run_time
    clean = flag_anomalies(lines, as_of) if cleaned else clean_lines(lines, as_of)
    kept = keep_priced_computing(clean)
    last = last_lines(kept, [C.ORDER_KEY])
    out = with_lineage(add_specs(last), run_time)
    cols = [F.col(c).cast(C.ORDER_TYPES[c]).alias(c) for c in C.ORDER_COLUMNS]
    return out.select(*cols, *extra)


def cells_digest(columns: list[str]) -> Column:
    """The SHA-256 of all cells, 32 bytes; each cell goes in with its length, and a missing one differs from an empty one."""
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Groups of exactly repeated lines (all 27 cells equal, NULL equal to NULL).

    An aggregation with map-side combine, so a group holding a large share of
    all lines is reduced before the shuffle. Lines are compared by a digest of
    their cells, so tasks don't hold whole lines in memory.

    One row per group: ``file_id`` and ``line_no`` of its last member in file
    order and ``copies``, the group size. Lines that differ in any cell, even
    in case or white space, are distinct.
    """
    last = [F.max_by(c, "_position").alias(c) for c in ("file_id", "line_no")]
    groups = lines.groupBy(cells_digest(C.RAW_COLUMNS).alias("_cells")).agg(*last, F.count(F.lit(1)).alias("copies"))
    return groups.select("file_id", "line_no", "copies")
