"""Ready-to-run jobs over a folder of export tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``export_files``, ``export_rows``, ``load_requests``, ``saved_filters``) and
returns a DataFrame. Jobs that need the stored order table first replay the
folder's load requests into a fresh store under the session's checkpoint
folder. What a folder's jobs share is built once and reused until one of its
tables changes.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura import config as C
from procura.operators import analytics as X
from procura.operators import cleaning as K
from procura.operators import dashboard as D
from procura.operators import graph as G
from procura.operators import market as M
from procura.operators import order_lines as L
from procura.operators import profiling as P
from procura.operators import reports as R
from procura.operators import steps as S
from procura.operators.similar_names import similar_names
from procura.plans.load import rebuild, replay_requests, replay_upserts
from procura.plans.ingest import read_stage, write_stage
from procura.plans.refresh import refresh_from_landing
from procura.plans.suite import load_summary as _load_summary
from procura.plans.suite import recent_runs as _recent_runs
from procura.plans.suite import run_report_suite
from procura.plans.transform import read_output, run_transform
from procura.sources import catalog as CAT
from procura.session import new_work_dir, scoped_conf
from procura.sinks.store import OrderStore
from procura.sources import tables

_SHARED: dict[tuple, object] = {}
_LOCK = threading.RLock()


def _shared_key(spark: SparkSession, folder: str, name: str) -> tuple:
    return name, spark.sparkContext.applicationId, folder, tables.folder_version(spark, folder)


def _shared(spark: SparkSession, folder: str, name: str, build: Callable[[], object]):
    """The result of ``build`` for the folder's present tables, built on first use."""
    key = _shared_key(spark, folder, name)
    with _LOCK:
        if key not in _SHARED:
            _SHARED[key] = build()
        return _SHARED[key]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines of every readable file, with their file's attributes."""
    return K.export_lines(tables.export_rows(spark, folder), tables.export_files(spark, folder))


def clean_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line parsed, normalised, derived and flagged (default ``as_of``), stored for all jobs that need whole lines.

    The parsing projection is very wide: fused into one generated method it
    is too large for the JIT, so this one write runs with per-expression code.
    """
    def build() -> DataFrame:
        path = new_work_dir(spark, "clean-lines")
        with scoped_conf(spark, {"spark.sql.codegen.wholeStage": "false"}):
            clean = K.clean_lines(lines(spark, folder), C.DEFAULT_AS_OF, keep_raw_dates=True)
            clean.withColumn(K.LINE_NUMBER, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)

    return _shared(spark, folder, "clean-lines", build)


def clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines for a job that needs few columns: the stage if it is stored, else only those columns are parsed."""
    stage = _SHARED.get(_shared_key(spark, folder, "clean-lines"))
    return stage if stage is not None else K.clean_lines(lines(spark, folder), C.DEFAULT_AS_OF)


def loaded_store(spark: SparkSession, folder: str) -> OrderStore:
    """The store after running every load request of ``folder``."""
    return _shared(spark, folder, "store", lambda: replay_requests(
        OrderStore(spark, new_work_dir(spark, "store")), clean_stage(spark, folder), tables.load_requests(spark, folder),
        tables.export_files(spark, folder), cleaned=True))


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_store(spark, folder).orders()


# -- transform ---------------------------------------------------------------------

def _transformed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the transform run over all lines of ``folder``."""
    root = _shared(spark, folder, "transform", lambda: run_transform(clean_stage(spark, folder), new_work_dir(spark, "transform")))
    return read_output(spark, root, name)


def transform_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All export lines as one batch: one clean, typed, flagged row per order."""
    return _transformed(spark, folder, "orders").select(*C.ORDER_COLUMNS)


def transform_keyless_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines as if no header had the order column."""
    return L.transform_without_order_ids(lines(spark, folder).drop(C.ORDER_KEY))


# -- load ----------------------------------------------------------------------------

def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return stored_orders(spark, folder)


def load_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_store(spark, folder).run_log()


def load_quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_store(spark, folder).quality_flags()


def rebuild_order_store(spark: SparkSession, folder: str) -> DataFrame:
    """Start the loaded store afresh from the whole export history; other jobs keep the tables that they opened."""
    store = OrderStore(spark, loaded_store(spark, folder).root)
    return rebuild(store, clean_stage(spark, folder)).orders()


# -- reports -------------------------------------------------------------------------

def active_orders(spark: SparkSession, folder: str) -> DataFrame:
    return R.active_orders(stored_orders(spark, folder))


def monthly_spend_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_spend_trend(stored_orders(spark, folder))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_suppliers(stored_orders(spark, folder))


def top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_buyers(stored_orders(spark, folder))


def spend_by_value_tier(spark: SparkSession, folder: str) -> DataFrame:
    return R.spend_by_value_tier(stored_orders(spark, folder))


def spend_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return R.spend_by_department(stored_orders(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products(stored_orders(spark, folder))


def processor_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.processor_brand_share(stored_orders(spark, folder))


# -- dashboard ---------------------------------------------------------------------

def _selected(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each saved filter and stored order that it selects, expanded from one stored row per order."""
    def build() -> DataFrame:
        path = new_work_dir(spark, "saved-filter-selection")
        D.tag_with_filters(stored_orders(spark, folder), tables.saved_filters(spark, folder)).write.parquet(path)
        return spark.read.parquet(path)

    return D.per_filter(_shared(spark, folder, "saved-filter-selection", build))


def saved_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return D.saved_filter_orders(_selected(spark, folder))


def facet_domains(spark: SparkSession, folder: str) -> DataFrame:
    return D.facet_domains(stored_orders(spark, folder))


def quarters_for_saved_years(spark: SparkSession, folder: str) -> DataFrame:
    return D.quarters_for_years(stored_orders(spark, folder), tables.saved_filters(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.overview_kpis(_selected(spark, folder))


def filtered_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return D.filtered_monthly_spend(_selected(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return D.status_breakdown(_selected(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return D.tier_distribution(_selected(spark, folder))


def supplier_table(spark: SparkSession, folder: str) -> DataFrame:
    return D.supplier_table(_selected(spark, folder))


def top_suppliers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_suppliers_by_name(_selected(spark, folder))


def supplier_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return D.supplier_concentration(_selected(spark, folder))


def buyer_table(spark: SparkSession, folder: str) -> DataFrame:
    return D.buyer_table(_selected(spark, folder))


def top_buyers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_buyers_by_name(_selected(spark, folder))


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_departments(_selected(spark, folder))


def processor_brand_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.processor_brand_kpis(_selected(spark, folder))


def top_processor_skus(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_processor_skus(_selected(spark, folder))


def brand_sku_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return D.brand_sku_matrix(_selected(spark, folder))


def top_models(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_models(_selected(spark, folder))


def ram_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return D.ram_distribution(_selected(spark, folder))


def storage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return D.storage_distribution(_selected(spark, folder))


def flag_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.flag_kpis(_selected(spark, folder))


def flag_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.flag_trend(_selected(spark, folder))


def anomaly_explorer(spark: SparkSession, folder: str) -> DataFrame:
    return D.anomaly_explorer(_selected(spark, folder))


# -- file catalogue ------------------------------------------------------------------

def export_format_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.format_dispatch(tables.export_files(spark, folder))


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.header_mapping(tables.export_files(spark, folder))


def latest_export_file(spark: SparkSession, folder: str) -> DataFrame:
    return CAT.latest_readable_file(tables.export_files(spark, folder))


# -- per-line cleaning steps -----------------------------------------------------------

def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return S.parsed_dates(clean_columns(spark, folder))


def parse_money_columns(spark: SparkSession, folder: str) -> DataFrame:
    return S.parsed_money(clean_columns(spark, folder))


def parse_integer_columns(spark: SparkSession, folder: str) -> DataFrame:
    return S.parsed_integers(clean_columns(spark, folder))


def normalise_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalised_text(clean_columns(spark, folder))


def derive_order_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return S.derived_attributes(clean_columns(spark, folder))


def flag_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return S.anomaly_flags(clean_columns(spark, folder))


def extract_product_specs(spark: SparkSession, folder: str) -> DataFrame:
    return S.product_specs(clean_columns(spark, folder))


def split_processor_brand(spark: SparkSession, folder: str) -> DataFrame:
    return S.processor_split(clean_columns(spark, folder))


def keep_priced_computing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.priced_computing_lines(clean_columns(spark, folder))


def keep_last_row_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return S.last_line_per_order(clean_columns(spark, folder))


def distinct_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return S.repeated_lines(lines(spark, folder))


# -- profiles and summaries ------------------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _transformed(spark, folder, "column_profile")


def transform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _transformed(spark, folder, "summary")


def step_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _transformed(spark, folder, "step_metrics")


def extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_summary(lines(spark, folder), CAT.file_catalog(tables.export_files(spark, folder)))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _load_summary(loaded_store(spark, folder))


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _recent_runs(loaded_store(spark, folder).run_log())


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    store = loaded_store(spark, folder)
    return run_report_suite(store.orders(), new_work_dir(spark, "reports"))


def file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return X.file_reconciliation(lines(spark, folder), CAT.file_catalog(tables.export_files(spark, folder)),
                                 loaded_store(spark, folder).run_log(), tables.load_requests(spark, folder))


def ingest_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return X.ingest_lag_by_month(lines(spark, folder))


# -- analytics --------------------------------------------------------------------------

def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table when each load replaces the stored row of an order."""
    return _shared(spark, folder, "latest", lambda: replay_upserts(
        OrderStore(spark, new_work_dir(spark, "upsert")), clean_stage(spark, folder), tables.load_requests(spark, folder),
        tables.export_files(spark, folder), cleaned=True))


def upsert_latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    return latest_order_state(spark, folder)


def cancellation_rate_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return X.cancellation_rate_by_supplier(latest_order_state(spark, folder))


def missed_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return X.missed_cancellations(stored_orders(spark, folder), lines(spark, folder))


def supplier_buyer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return X.supplier_buyer_spend(stored_orders(spark, folder))


def supplier_concentration_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    return X.supplier_concentration_by_department_year(stored_orders(spark, folder))


def department_spend_growth(spark: SparkSession, folder: str) -> DataFrame:
    return X.department_spend_growth(stored_orders(spark, folder))


def processor_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return X.processor_price_trend(stored_orders(spark, folder))


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return X.unit_price_outliers(stored_orders(spark, folder))


def supplier_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return G.supplier_identity_clusters(clean_columns(spark, folder), cleaned=True,
                                        work=new_work_dir(spark, "clusters"))


def approx_distinct_suppliers_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_suppliers_by_department(stored_orders(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_order_value_quantiles(stored_orders(spark, folder))


def product_spec_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return X.product_spec_catalog(_transformed(spark, folder, "orders"))


def order_delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    return X.order_delivery_totals(lines(spark, folder))


def supplier_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return M.supplier_price_index(stored_orders(spark, folder))


def entity_supplier_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    return M.entity_supplier_loyalty(stored_orders(spark, folder))


def split_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return M.split_purchases(stored_orders(spark, folder))


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    return M.spend_cube(stored_orders(spark, folder))


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return M.delivery_lead_time(stored_orders(spark, folder), tables.delivery_receipts(spark, folder))


def order_state_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.order_state_history(lines(spark, folder))


def order_receipt_matching(spark: SparkSession, folder: str) -> DataFrame:
    return L.order_receipt_matching(lines(spark, folder), tables.delivery_receipts(spark, folder))


def similar_supplier_names(spark: SparkSession, folder: str) -> DataFrame:
    return similar_names(clean_columns(spark, folder).select(F.col("supplier_name").alias("name")))


# -- incremental refresh -----------------------------------------------------------------

def landing_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Process every landed file once, in landing order, into a fresh store; return the stored orders."""
    store = OrderStore(spark, new_work_dir(spark, "landing"))
    refresh_from_landing(store, tables.export_rows(spark, folder), tables.export_files(spark, folder))
    return store.orders()


def transform_from_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Store the extract stage, then transform it in a separate read, as a resumed run does."""
    stage = write_stage(lines(spark, folder), new_work_dir(spark, "extract-stage"))
    path = new_work_dir(spark, "transform-stage")
    K.transform_orders(read_stage(spark, stage), as_of=C.DEFAULT_AS_OF).write.parquet(path)
    return spark.read.parquet(path)
