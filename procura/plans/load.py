"""Loading export batches into the stored order table.

Two ways to run a queue of load requests give the same final tables:

* :func:`replay_requests` computes the whole queue in one plan. Each request's
  batch is its file's lines cleaned and deduplicated alone (``as_of`` the UTC
  date of the request); an order is stored from the earliest request whose
  batch holds it, so later exports never replace it. This is one shuffle on
  ``order_id`` plus small per-request aggregates, instead of one job per request.
* :func:`load_file` runs one request against the store incrementally (look up
  the stored ones of its orders, append the others, audit), as a scheduled or streaming load does.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura import config as C
from procura.functions.attributes import flag_future_date
from procura.functions.dates import utc_date
from procura.operators import cleaning as K
from procura.operators.joins import join_small
from procura.sinks.store import LOAD_EFFECTS_SCHEMA, RUN_COLUMN, OrderStore, is_active
from procura.plans.suite import load_summary
from procura.sources.catalog import file_catalog

log = logging.getLogger(__name__)


# Of a batch's rows, what loads need to choose orders and to count flags; whole lines are picked by number.
BATCH_COLUMNS = [K.LINE_NUMBER, "file_id", "line_no", C.ORDER_KEY, "published_date", *[c for c in C.FLAG_COLUMNS if c != "flag_future_date"]]


def kept_lines(store: OrderStore, lines: DataFrame, cleaned: bool = False) -> DataFrame:
    """The cleaned lines that pass the filters, each with a number; stored under ``store`` if they had none.

    With ``cleaned``, ``lines`` are already in :func:`~procura.operators.cleaning.clean_lines` form.
    """
    kept = K.keep_priced_computing(lines if cleaned else K.clean_lines(lines, C.DEFAULT_AS_OF))
    if K.LINE_NUMBER in kept.columns:
        return kept
    return store.materialize(kept.withColumn(K.LINE_NUMBER, F.monotonically_increasing_id()), "lines")


def file_batches(kept: DataFrame) -> DataFrame:
    """Every file's batch: its kept lines deduplicated within the file alone.

    One narrow row per (``file_id``, ``order_id``), the file's last kept line of
    the order. ``flag_future_date`` is left to be set per request.
    """
    return K.keep_last(kept.select(*BATCH_COLUMNS), ["file_id", C.ORDER_KEY], ["line_no"])


def request_queue(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests with their file name and whether the file is readable, in run order."""
    cat = file_catalog(files).select("file_id", "file_name", "reader")
    return join_small(requests.select("request_id", "file_id", "requested_at"), cat, "file_id", "left")


def _batch_for_request(batch: DataFrame) -> DataFrame:
    """Set request-dependent columns: ``flag_future_date`` and lineage."""
    return batch.withColumns({
        "flag_future_date": flag_future_date(F.col("published_date"), utc_date(F.col("requested_at"))),
        "_extracted_at": F.col("requested_at"),
        "_pipeline_version": F.lit(C.PIPELINE_VERSION),
    })


def replay_requests(store: OrderStore, lines: DataFrame, requests: DataFrame, files: DataFrame,
                    cleaned: bool = False) -> OrderStore:
    """Run a queue of load requests (in ``requested_at``, ``request_id`` order) in one pass.

    Writes the stored orders, one run-log row per request, flag totals per
    successful request and per-request effects, and logs the summary of the
    last run. Orders already in the store are kept and never replaced. When a
    write fails, every request gets an ``error`` run row and the exception is
    re-raised.
    """
    store.create()
    queue = request_queue(requests, files).withColumn(
        "run_id", F.concat(F.lit("run_"), F.col("request_id").cast("string")))
    try:
        _replay(store, lines, queue, cleaned)
    except Exception:
        store.append("run_log", _run_rows(queue, F.lit(0), F.lit(0), F.lit("error")))
        raise
    _log_summary(store)
    return store


def _run_rows(queue: DataFrame, loaded: Column, skipped: Column, status: Column) -> DataFrame:
    return queue.select("run_id", F.col("requested_at").alias("loaded_at"), F.col("file_name").alias("source_file"),
                        loaded.cast("bigint").alias("records_loaded"), skipped.cast("bigint").alias("records_skipped"),
                        F.lit(C.PIPELINE_VERSION).alias("pipeline_version"), status.alias("status"))


def _log_summary(store: OrderStore) -> None:
    for run in load_summary(store).orderBy(F.col("table_rows").desc()).take(1):
        log.info("after the last load: %s", run)


def _replay(store: OrderStore, lines: DataFrame, queue: DataFrame, cleaned: bool) -> None:
    readable = queue.where(F.col("reader").isNotNull())
    kept = kept_lines(store, lines, cleaned)
    batches = store.materialize(file_batches(kept), "batches")

    # The first readable request of each file is the only one that can store its rows.
    first = readable.groupBy("file_id").agg(F.min(F.struct("requested_at", "request_id", "run_id")).alias("_first")) \
        .select("file_id", F.col("_first.requested_at").alias("requested_at"),
                F.col("_first.request_id").alias("request_id"), F.col("_first.run_id").alias(RUN_COLUMN))
    first = store.materialize(first, "requests")
    candidates = join_small(batches.select(K.LINE_NUMBER, "file_id", C.ORDER_KEY), first, "file_id")
    w = Window.partitionBy(C.ORDER_KEY).orderBy("requested_at", "request_id")
    winners = candidates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    stored_keys = store.orders_near(batches).select(F.col(C.ORDER_KEY).alias("_stored_key"))
    winners = winners.join(stored_keys, winners[C.ORDER_KEY].eqNullSafe(stored_keys["_stored_key"]), "left_anti")
    winners = K.pick_lines(kept, winners.select(K.LINE_NUMBER))
    store.append_orders(K.add_specs(_batch_for_request(join_small(winners, first, "file_id"))))

    stored = store.orders_with_run().join(queue.select(F.col("run_id").alias(RUN_COLUMN)), RUN_COLUMN)
    loaded = stored.groupBy(F.col(RUN_COLUMN).alias("run_id")).agg(
        F.count(F.lit(1)).alias("records_loaded"),
        F.sum(F.when(is_active(), F.col("subtotal_pen"))).cast("decimal(28,2)").alias("active_spend_added"),
    )
    sizes = batches.groupBy("file_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    runs = join_small(join_small(queue, sizes, "file_id", "left"), loaded, "run_id", "left")
    ok = F.col("reader").isNotNull()
    runs = store.materialize(runs.select(
        "run_id",
        F.col("requested_at").alias("loaded_at"),
        F.col("file_name").alias("source_file"),
        F.when(ok, F.coalesce("records_loaded", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("records_loaded"),
        F.when(ok, F.coalesce("batch_rows", F.lit(0)) - F.coalesce("records_loaded", F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("records_skipped"),
        F.lit(C.PIPELINE_VERSION).alias("pipeline_version"),
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        "request_id", "active_spend_added",
    ), "runs")
    store.append("load_effects", runs.select(
        "run_id", "loaded_at", F.col("request_id").cast("bigint").alias("run_order"),
        "records_loaded", "records_skipped", "active_spend_added",
    ).select(*LOAD_EFFECTS_SCHEMA.fieldNames()))

    store.append("quality_flags", _flag_totals(batches, readable))
    store.append("run_log", runs.select(*C.RUN_LOG_SCHEMA.fieldNames()))  # last: runs in it are complete


def _flag_totals(batches: DataFrame, readable: DataFrame) -> DataFrame:
    """Flag totals of every readable request over its whole batch, skipped rows included."""
    per_request = _batch_for_request(join_small(
        batches.select("file_id", "published_date", *[c for c in C.FLAG_COLUMNS if c != "flag_future_date"]),
        readable.select("file_id", "request_id", "requested_at"), "file_id"))
    totals = per_request.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total_records"), *[F.count_if(F.col(c)).alias(c) for c in C.FLAG_COLUMNS])
    return join_small(readable.select("request_id", "requested_at"), totals, "request_id", "left").select(
        F.concat(F.lit("run_"), F.col("request_id").cast("string")).alias("run_id"),
        F.col("requested_at").alias("loaded_at"),
        F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "flag_zero_value", "flag_future_date", "flag_negative_value",
            "flag_missing_supplier", "flag_missing_entity")],
        F.lit(0).cast("bigint").alias("igv_flag"),
    )


def rebuild(store: OrderStore, lines: DataFrame, as_of=C.DEFAULT_AS_OF, run_time: dt.datetime | None = None) -> OrderStore:
    """Load all cleaned lines as one batch into new tables, so each order shows its last export; these then replace the store's.

    If it fails, the store keeps its tables and logs an ``error`` run.
    """
    run_time = run_time or K.default_run_time(as_of)
    store.create()
    run_id = f"rebuild_{store.sets.count()}"
    try:
        batch = K.transform_orders(lines, as_of, run_time, cleaned=True)
        fresh = store.successor()
        fresh.load_batch(batch, run_id, run_time, None)
        store.replace_by(fresh)
    except Exception:
        store.log_run(run_id, run_time, None, 0, 0, "error")
        raise
    _log_summary(store)
    return store


def load_file(store: OrderStore, file_lines: DataFrame, run_id: str, requested_at, source_file: str | None,
              readable: bool = True, run_order: int = 0) -> dict:
    """Run one load request incrementally: transform the file alone and append unseen orders.

    An unreadable file is logged as an ``error`` run that stores nothing.
    """
    store.create()
    if not readable:
        store.log_run(run_id, requested_at, source_file, 0, 0, "error", run_order)
        return {"loaded": 0, "skipped": 0, "loaded_at": requested_at}
    as_of = requested_at.astimezone(dt.timezone.utc).date().isoformat()
    batch = K.transform_orders(file_lines, as_of=as_of, run_time=requested_at)
    return store.load_batch(batch, run_id, requested_at, source_file, run_order)


def replay_upserts(store: OrderStore, lines: DataFrame, requests: DataFrame, files: DataFrame,
                   cleaned: bool = False) -> DataFrame:
    """Run a request queue as merges: the newest batch holding an order replaces the stored row.

    Computed in one pass: every readable request's batch is its file's batch
    with that request's ``as_of`` and run time; per ``order_id`` the row of
    the latest request (``requested_at``, then ``request_id``) wins. Orders
    that no batch holds stay as stored. The merged orders fill new tables, with
    all earlier flag totals, run effects and log rows, and these then replace the
    store's in one step. Each request has a run-log row, whose loaded rows are
    those it inserted or replaced, and flag totals; the last run's effects are the
    net change of rows and active spend.
    """
    store.create()
    queue = request_queue(requests, files).withColumn("run_id", F.concat(F.lit("run_"), F.col("request_id").cast("string")))
    readable = queue.where(F.col("reader").isNotNull()).select("file_id", "request_id", "requested_at")
    kept = kept_lines(store, lines, cleaned)
    batches = store.materialize(file_batches(kept), "batches")
    # Of a file's requests, only the last can leave its rows in the table.
    last_request = readable.groupBy("file_id").agg(F.max(F.struct("requested_at", "request_id")).alias("_last")).select("file_id", "_last.*")
    last_request = store.materialize(last_request.withColumn(RUN_COLUMN, F.concat(F.lit("run_"), F.col("request_id").cast("string"))), "requests")
    candidates = join_small(batches.select(K.LINE_NUMBER, "file_id", C.ORDER_KEY), last_request, "file_id")
    latest = store.materialize(K.keep_last(candidates, [C.ORDER_KEY], ["requested_at", "request_id"]).select(K.LINE_NUMBER, C.ORDER_KEY), "latest")
    merged = K.add_specs(_batch_for_request(join_small(K.pick_lines(kept, latest), last_request, "file_id")))

    before = store.orders_with_run()
    keys = latest.select(F.col(C.ORDER_KEY).alias("_merged_key"))
    untouched = before.join(keys, before[C.ORDER_KEY].eqNullSafe(keys["_merged_key"]), "left_anti")
    sizes = batches.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
    ok = F.col("reader").isNotNull()
    runs = _run_rows(join_small(queue, sizes, "file_id", "left"), F.when(ok, F.coalesce("_rows", F.lit(0))).otherwise(0),
                     F.lit(0), F.when(ok, "success").otherwise("error"))

    new = store.successor()
    new.append_orders(merged)
    new.append_orders(untouched)
    new.append("quality_flags", store.quality_flags().unionByName(_flag_totals(batches, readable)))
    new.append("load_effects", store.load_effects().select(*LOAD_EFFECTS_SCHEMA.fieldNames()))
    last = queue.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).first()
    if last is not None:
        figures = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.when(is_active(), F.col("subtotal_pen"))), F.lit(0)).alias("spend")]
        now, then = new.orders().agg(*figures).first(), store.orders().agg(*figures).first()
        new.log_effects(last["run_id"], last["requested_at"], now["rows"] - then["rows"], 0, last["request_id"], now["spend"] - then["spend"])
    new.append("run_log", store.run_log().unionByName(runs))
    return store.replace_by(new).orders()
