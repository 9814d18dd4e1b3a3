"""What the export lines tell beyond one row per order: earlier states and open deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura import config as C
from procura.functions.attributes import is_cancelled
from procura.operators import cleaning as K


def order_state_history(lines: DataFrame) -> DataFrame:
    """Every status an order went through across export files, with the time it was valid.

    A file shows an order by its last kept line there. Successive files with
    the same status form one version; a status that returns is a new one.
    """
    kept = K.keep_priced_computing(K.parse_values(lines)).where(F.col(C.ORDER_KEY).isNotNull()) \
        .select(C.ORDER_KEY, "order_status", *K.FILE_ORDER)
    shown = K.keep_last(kept, ["file_id", C.ORDER_KEY], ["line_no"])
    in_time = Window.partitionBy(C.ORDER_KEY).orderBy("_landed_at", "file_id")
    same = F.col("order_status").eqNullSafe(F.lag("order_status").over(in_time)) & (F.row_number().over(in_time) > 1)
    versions = shown.withColumn("_new", (~same).cast("int")).withColumn("version", F.sum("_new").over(in_time).cast("int")) \
        .groupBy(C.ORDER_KEY, "version").agg(F.first("order_status").alias("order_status"),
                                             F.min("_landed_at").alias("valid_from"), F.count(F.lit(1)).alias("exports"))
    following = F.lead("valid_from").over(Window.partitionBy(C.ORDER_KEY).orderBy("version"))
    return versions.select(C.ORDER_KEY, "version", "order_status", is_cancelled(F.col("order_status")).alias("is_cancelled"),
                           "valid_from", following.alias("valid_to"), "exports")


def order_receipt_matching(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ordered and received quantities of every delivery line, found on either side.

    The last export line of a delivery says what was ordered. Receipts sent
    twice count once, and returned goods reduce what was received.
    """
    key = [C.ORDER_KEY, "delivery_number"]
    parsed = K.parse_values(lines).dropna(subset=key).select(
        C.ORDER_KEY, F.col("delivery_number").cast("bigint").alias("delivery_number"),
        F.col("delivery_quantity").alias("ordered_quantity"), is_cancelled(F.col("order_status")).alias("is_cancelled"), *K.FILE_ORDER)
    ordered = K.keep_last(parsed, key).drop(*K.FILE_ORDER)
    received = receipts.dropDuplicates(["receipt_id"]).dropna(subset=key).groupBy(*key).agg(
        F.sum("received_quantity").alias("received_quantity"), F.max("received_at").alias("last_received_at"))
    got = F.coalesce("received_quantity", F.lit(0)).cast("bigint")
    return ordered.join(received, key, "full").select(
        *key, "is_cancelled", "ordered_quantity", got.alias("received_quantity"),
        (F.col("ordered_quantity") - got).alias("open_quantity"), "last_received_at")


def transform_without_order_ids(lines: DataFrame, as_of=C.DEFAULT_AS_OF, run_time=None) -> DataFrame:
    """Clean exports that name no orders: lines equal after cleaning become one, all others stay.

    Everything but the parsed cells follows from them, so lines are compared
    before attributes, flags and specs are added.
    """
    cells = [c for c in C.RAW_COLUMNS if c != C.ORDER_KEY]
    kept = K.keep_priced_computing(K.parse_values(lines)).select(*cells, "_source_file").distinct()
    out = K.add_specs(K.flag_anomalies(K.derive_attributes(kept), as_of))
    out = K.with_lineage(out, K.default_run_time(as_of) if run_time is None else run_time)
    return out.select(*[F.col(c).cast(C.ORDER_TYPES[c]).alias(c) for c in C.ORDER_COLUMNS if c != C.ORDER_KEY])
