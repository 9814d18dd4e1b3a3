"""The catalogue of landed export files: reader, number style and header mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.config import HEADER_TO_COLUMN, READERS, SNAPSHOT_PREFIX
from procura.functions.text import strip_ws


def _header_map() -> Column:
    return F.create_map(*[x for h, c in HEADER_TO_COLUMN.items() for x in (F.lit(h), F.lit(c))])


def file_suffix(name: Column) -> Column:
    """Lower-cased text after the last dot of a file name ('' without a dot)."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def reader_for(suffix: Column, readers: dict[str, str] = READERS) -> Column:
    expr = None
    for ext, reader in readers.items():
        expr = (F.when if expr is None else expr.when)(suffix == ext, F.lit(reader))
    return expr


def dispatch_columns() -> dict[str, Column]:
    """Reader, snapshot marker, number style and rejection reason of ``file_name``."""
    suffix = file_suffix(F.col("file_name"))
    reader = reader_for(suffix)
    snapshot = F.col("file_name").startswith(SNAPSHOT_PREFIX)
    return {
        "reader": reader,
        "is_snapshot": snapshot,
        "decimal_style": F.when(reader.isNull(), F.lit(None).cast("string"))
        .when((reader == "workbook") | snapshot, F.lit("dot"))
        .otherwise(F.lit("comma")),
        "reason": F.when(reader.isNull(), F.concat(F.lit("unsupported format: ."), suffix)),
    }


def format_dispatch(files: DataFrame) -> DataFrame:
    """Classify each landed file by the reader its name selects.

    Workbooks and snapshots write numbers with a dot decimal point, other text
    exports with a decimal comma. Unsupported suffixes get a reason instead.
    """
    return files.select("file_id", *[c.alias(n) for n, c in dispatch_columns().items()])


def header_mapping(files: DataFrame) -> DataFrame:
    """One row per header cell: its position, text and canonical column (NULL if unknown)."""
    return files.select("file_id", F.posexplode("header").alias("pos", "raw_header")).select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        F.try_element_at(_header_map(), strip_ws(F.col("raw_header"))).alias("column"),
    )


def mapped_columns(header: Column) -> Column:
    """Distinct canonical columns a header maps to, as an array."""
    mapped = F.transform(header, lambda h: F.try_element_at(_header_map(), strip_ws(h)))
    return F.array_distinct(F.filter(mapped, lambda c: c.isNotNull()))


def file_catalog(files: DataFrame) -> DataFrame:
    """Per file: name, landing time, reader, number style and which columns its header has.

    The result is one narrow row per file, used as the dimension side of joins
    with export lines.
    """
    mapped = mapped_columns(F.col("header"))
    base = files.select("file_id", "file_name", "landed_at", *[c.alias(n) for n, c in dispatch_columns().items()],
                        mapped.alias("mapped_columns"))
    return base.select(
        "file_id", "file_name", "landed_at", "reader", "is_snapshot", "decimal_style", "reason",
        F.size("mapped_columns").cast("int").alias("n_mapped"),
        *[F.array_contains("mapped_columns", c).alias(f"_has_{c}") for c in ("unit_price_pen", "category")],
    )


def latest_readable_file(files: DataFrame, file_name: str | None = None) -> DataFrame:
    """The file an unattended run processes: the most recently landed readable one.

    Ties on landing time go to the greatest file name. An explicit ``file_name``
    overrides the choice and must exist. No candidate raises ``FileNotFoundError``.
    """
    cols = files.select("file_id", "file_name", "landed_at")
    if file_name is not None:
        out = cols.where(F.col("file_name") == file_name)
        if out.limit(1).count() == 0:
            raise FileNotFoundError(f"export file not found: {file_name}")
        return out.limit(1)
    readable = cols.where(reader_for(file_suffix(F.col("file_name"))).isNotNull())
    best = readable.agg(F.max_by(F.struct("file_id", "file_name", "landed_at"),
                                 F.struct("landed_at", F.col("file_name").cast("binary"))).alias("f"))
    out = best.where(F.col("f").isNotNull()).select("f.*")
    if out.limit(1).count() == 0:
        raise FileNotFoundError("no readable export file (.csv or .xlsx) has landed")
    return out

