"""Constants of the purchase-order export format and of the business rules.

Every rule that may need tuning (categories, tiers, brands, labels, tokens)
is a plain value here and a keyword parameter of the operators that use it.
"""

from __future__ import annotations

from pyspark.sql import types as T

PIPELINE_VERSION = "1.0.0"

# Source header of each export column, in export order, and its column name.
SOURCE_HEADERS: list[tuple[str, str]] = [
    ("Nro", "row_number"),
    ("Código Acuerdo Marco", "framework_code"),
    ("Ruc Proveedor", "supplier_ruc"),
    ("Razón Social Proveedor", "supplier_name"),
    ("Ruc Entidad", "entity_ruc"),
    ("Razón Social Entidad", "entity_name"),
    ("Unidad Ejecutora", "executing_unit"),
    ("Procedimiento", "procedure"),
    ("Tipo de Compra", "purchase_type"),
    ("Orden Electrónica", "order_id"),
    ("Estado de la Orden Electrónica", "order_status"),
    ("Fecha Publicación", "published_date"),
    ("Fecha Aceptación", "accepted_date"),
    ("Acuerdo Marco", "framework_agreement"),
    ("Ubigeo Proveedor", "supplier_ubigeo"),
    ("Catálogo", "catalog"),
    ("Categoría", "category"),
    ("Descripción Ficha Producto", "product_description"),
    ("Marca Ficha Producto", "product_brand"),
    ("Nro. Parte", "part_number"),
    ("Nro. Entrega", "delivery_number"),
    ("Dep. Entrega", "delivery_department"),
    ("Prov. Entrega", "delivery_province"),
    ("Dist. Entrega", "delivery_district"),
    ("Cantidad Entrega", "delivery_quantity"),
    ("Precio Unitario", "unit_price_pen"),
    ("Sub Total", "subtotal_pen"),
]
RAW_COLUMNS: list[str] = [name for _, name in SOURCE_HEADERS]
HEADER_TO_COLUMN: dict[str, str] = dict(SOURCE_HEADERS)

# Cells that mean "no value" in an export, compared exactly.
NULL_TOKENS: list[str] = ["", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A"]

# Free-text columns that are trimmed, upper-cased and stripped of placeholders.
TEXT_COLUMNS: list[str] = [
    "supplier_name", "entity_name", "executing_unit", "order_status", "purchase_type",
    "procedure", "framework_agreement", "catalog", "category", "product_description",
    "product_brand", "delivery_department", "delivery_province", "delivery_district",
]
# Normalised texts that mean "no value".
TEXT_PLACEHOLDERS: list[str] = ["", "NAN", "NONE"]

DATE_COLUMNS: list[str] = ["published_date", "accepted_date"]
MONEY_COLUMNS: list[str] = ["unit_price_pen", "subtotal_pen"]
# Whole-number columns and their Spark types.
INTEGER_COLUMNS: dict[str, str] = {
    "row_number": "bigint",
    "supplier_ruc": "bigint",
    "entity_ruc": "bigint",
    "delivery_number": "int",
    "delivery_quantity": "bigint",
}

# Product categories kept by the row filter, exact after normalisation.
COMPUTING_CATEGORIES: list[str] = [
    "COMPUTADORA DE ESCRITORIO",
    "COMPUTADORA PORTATIL",
    "COMPUTADORA TODO EN UNO",
    "ESTACION DE TRABAJO",
    "ESTACION DE TRABAJO PORTATIL",
]

# Value tiers of an order's subtotal: (lower bound inclusive, upper bound exclusive, label).
VALUE_TIERS: list[tuple[int, int | None, str]] = [
    (0, 10_000, "micro"),
    (10_000, 100_000, "small"),
    (100_000, 500_000, "medium"),
    (500_000, 1_000_000, "large"),
    (1_000_000, None, "mega"),
]
# Tier given to negative subtotals.
NEGATIVE_TIER = "mega"
TIER_ORDER: list[str] = [label for _, _, label in VALUE_TIERS]

# Status text marking a cancelled order.
CANCELLED_MARKER = "ANUL"

# Processor brands recognised at the start of the processor text.
PROCESSOR_BRANDS: list[str] = ["INTEL", "AMD"]

# Labels that end a labelled spec value in a product description.
SPEC_STOP_LABELS: list[str] = [
    "PROCESADOR", "RAM", "ALMACENAMIENTO", "PANTALLA", "LAN", "WLAN", "BLUETOOTH", "USB",
    "VGA", "HDMI", "SIST. OPER", "BATERIA", "PESO", "UNIDAD OPTICA", "CAMARA WEB",
    "TECLADO", "MOUSE", "SUITE OFIMATICA PRE-INSTALADA", "SUITE OFIMATICA", "G. F",
    "SIST. MANEJO RAEE",
]
# Labelled spec columns and the label that introduces each value.
SPEC_LABELS: dict[str, str] = {
    "spec_processor": "PROCESADOR",
    "spec_ram": "RAM",
    "spec_storage": "ALMACENAMIENTO",
}
MODEL_MARKER = "UNIDAD"
MODEL_EXCLUDED_SUFFIX = "OPTICA"
MODEL_END_LABEL = "SIST. MANEJO RAEE"

FLAG_COLUMNS: list[str] = [
    "flag_zero_value", "flag_negative_value", "flag_future_date",
    "flag_missing_supplier", "flag_missing_entity",
]
SPEC_COLUMNS: list[str] = [
    "product_category", "spec_processor", "spec_processor_brand", "spec_processor_sku",
    "spec_ram", "spec_storage", "spec_model",
]
DERIVED_COLUMNS: list[str] = [
    "order_year", "order_month", "order_quarter", "order_ym", "value_tier", "is_cancelled",
]
LINEAGE_COLUMNS: list[str] = ["_source_file", "_extracted_at", "_pipeline_version"]

DEFAULT_AS_OF = "2025-01-01"
ORDER_KEY = "order_id"

# Suffixes (lower case) of readable exports and the reader each selects.
READERS: dict[str, str] = {"csv": "csv", "xlsx": "workbook"}
SNAPSHOT_PREFIX = "snapshot_"


_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(), "decimal(18,2)": T.DecimalType(18, 2),
}


def _field(name: str, dtype: str) -> T.StructField:
    return T.StructField(name, _TYPES[dtype], True)


_ORDER_TYPES: list[tuple[str, str]] = [
    ("row_number", "bigint"), ("framework_code", "string"), ("supplier_ruc", "bigint"),
    ("supplier_name", "string"), ("entity_ruc", "bigint"), ("entity_name", "string"),
    ("executing_unit", "string"), ("procedure", "string"), ("purchase_type", "string"),
    ("order_id", "string"), ("order_status", "string"), ("published_date", "timestamp_ntz"),
    ("accepted_date", "timestamp_ntz"), ("framework_agreement", "string"),
    ("supplier_ubigeo", "string"), ("catalog", "string"), ("category", "string"),
    ("product_description", "string"), ("product_brand", "string"), ("part_number", "string"),
    ("delivery_number", "int"), ("delivery_department", "string"),
    ("delivery_province", "string"), ("delivery_district", "string"),
    ("delivery_quantity", "bigint"), ("unit_price_pen", "decimal(18,2)"),
    ("subtotal_pen", "decimal(18,2)"), ("order_year", "int"), ("order_month", "int"),
    ("order_quarter", "int"), ("order_ym", "string"), ("value_tier", "string"),
    ("is_cancelled", "boolean"), ("flag_zero_value", "boolean"),
    ("flag_negative_value", "boolean"), ("flag_future_date", "boolean"),
    ("flag_missing_supplier", "boolean"), ("flag_missing_entity", "boolean"),
    ("product_category", "string"), ("spec_processor", "string"),
    ("spec_processor_brand", "string"), ("spec_processor_sku", "string"),
    ("spec_ram", "string"), ("spec_storage", "string"), ("spec_model", "string"),
    ("_source_file", "string"), ("_extracted_at", "timestamp"), ("_pipeline_version", "string"),
]
ORDER_COLUMNS: list[str] = [name for name, _ in _ORDER_TYPES]
ORDER_TYPES: dict[str, str] = dict(_ORDER_TYPES)
ORDER_SCHEMA = T.StructType([_field(n, t) for n, t in _ORDER_TYPES])

EXTRACT_COLUMNS: list[str] = ["_source_file", "source_line", *RAW_COLUMNS, "_extracted_at", "_pipeline_version"]
EXTRACT_SCHEMA = T.StructType(
    [_field("_source_file", "string"), _field("source_line", "bigint")]
    + [_field(c, "string") for c in RAW_COLUMNS]
    + [_field("_extracted_at", "timestamp"), _field("_pipeline_version", "string")]
)

RUN_LOG_SCHEMA = T.StructType([
    _field("run_id", "string"), _field("loaded_at", "timestamp"), _field("source_file", "string"),
    _field("records_loaded", "bigint"), _field("records_skipped", "bigint"),
    _field("pipeline_version", "string"), _field("status", "string"),
])
QUALITY_SCHEMA = T.StructType(
    [_field("run_id", "string"), _field("loaded_at", "timestamp"), _field("total_records", "bigint")]
    + [_field(c, "bigint") for c in [
        "flag_zero_value", "flag_future_date", "flag_negative_value",
        "flag_missing_supplier", "flag_missing_entity", "igv_flag"]]
)
