"""Expected-result SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant reads the export tables registered as views under their own
names and returns the same rows and columns as the query of the same name.
"""

from __future__ import annotations

EXPORT_FORMAT_DISPATCH_SQL = """
SELECT file_id,
       CASE suf WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'workbook' END AS reader,
       starts_with(file_name, 'snapshot_') AS is_snapshot,
       CASE WHEN suf NOT IN ('csv', 'xlsx') THEN NULL
            WHEN suf = 'xlsx' OR starts_with(file_name, 'snapshot_') THEN 'dot' ELSE 'comma' END AS decimal_style,
       CASE WHEN suf NOT IN ('csv', 'xlsx') THEN 'unsupported format: .' || suf END AS reason
FROM (SELECT *, CASE WHEN contains(file_name, '.') THEN lower(split_part(file_name, '.', -1)) ELSE '' END AS suf
      FROM export_files)
"""

LATEST_EXPORT_FILE_SQL = """
SELECT file_id, file_name, landed_at FROM export_files
WHERE lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.xlsx'
ORDER BY landed_at DESC, file_name DESC LIMIT 1
"""

HEADER_MAPPING_SQL = """
SELECT file_id, CAST(pos AS INTEGER) AS position, raw_header,
       CASE trim(raw_header, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160))
                WHEN 'Nro' THEN 'row_number'
                WHEN 'Código Acuerdo Marco' THEN 'framework_code'
                WHEN 'Ruc Proveedor' THEN 'supplier_ruc'
                WHEN 'Razón Social Proveedor' THEN 'supplier_name'
                WHEN 'Ruc Entidad' THEN 'entity_ruc'
                WHEN 'Razón Social Entidad' THEN 'entity_name'
                WHEN 'Unidad Ejecutora' THEN 'executing_unit'
                WHEN 'Procedimiento' THEN 'procedure'
                WHEN 'Tipo de Compra' THEN 'purchase_type'
                WHEN 'Orden Electrónica' THEN 'order_id'
                WHEN 'Estado de la Orden Electrónica' THEN 'order_status'
                WHEN 'Fecha Publicación' THEN 'published_date'
                WHEN 'Fecha Aceptación' THEN 'accepted_date'
                WHEN 'Acuerdo Marco' THEN 'framework_agreement'
                WHEN 'Ubigeo Proveedor' THEN 'supplier_ubigeo'
                WHEN 'Catálogo' THEN 'catalog'
                WHEN 'Categoría' THEN 'category'
                WHEN 'Descripción Ficha Producto' THEN 'product_description'
                WHEN 'Marca Ficha Producto' THEN 'product_brand'
                WHEN 'Nro. Parte' THEN 'part_number'
                WHEN 'Nro. Entrega' THEN 'delivery_number'
                WHEN 'Dep. Entrega' THEN 'delivery_department'
                WHEN 'Prov. Entrega' THEN 'delivery_province'
                WHEN 'Dist. Entrega' THEN 'delivery_district'
                WHEN 'Cantidad Entrega' THEN 'delivery_quantity'
                WHEN 'Precio Unitario' THEN 'unit_price_pen'
                WHEN 'Sub Total' THEN 'subtotal_pen'
       END AS "column"
FROM (SELECT file_id, unnest(header) AS raw_header, unnest(range(1, len(header) + 1)) AS pos FROM export_files)
"""

DISTINCT_EXPORT_LINES_SQL = """
WITH lines AS (
    SELECT r.file_id, r.line_no, f.landed_at,
           CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END AS row_number,
           CASE WHEN r.framework_code IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.framework_code END AS framework_code,
           CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END AS supplier_ruc,
           CASE WHEN r.supplier_name IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_name END AS supplier_name,
           CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END AS entity_ruc,
           CASE WHEN r.entity_name IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_name END AS entity_name,
           CASE WHEN r.executing_unit IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.executing_unit END AS executing_unit,
           CASE WHEN r.procedure IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.procedure END AS procedure,
           CASE WHEN r.purchase_type IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.purchase_type END AS purchase_type,
           CASE WHEN r.order_id IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.order_id END AS order_id,
           CASE WHEN r.order_status IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.order_status END AS order_status,
           CASE WHEN r.published_date IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.published_date END AS published_date,
           CASE WHEN r.accepted_date IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.accepted_date END AS accepted_date,
           CASE WHEN r.framework_agreement IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.framework_agreement END AS framework_agreement,
           CASE WHEN r.supplier_ubigeo IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ubigeo END AS supplier_ubigeo,
           CASE WHEN r.catalog IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.catalog END AS catalog,
           CASE WHEN r.category IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.category END AS category,
           CASE WHEN r.product_description IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.product_description END AS product_description,
           CASE WHEN r.product_brand IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.product_brand END AS product_brand,
           CASE WHEN r.part_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.part_number END AS part_number,
           CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END AS delivery_number,
           CASE WHEN r.delivery_department IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_department END AS delivery_department,
           CASE WHEN r.delivery_province IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_province END AS delivery_province,
           CASE WHEN r.delivery_district IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_district END AS delivery_district,
           CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END AS delivery_quantity,
           CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END AS unit_price_pen,
           CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END AS subtotal_pen
    FROM export_rows r JOIN export_files f USING (file_id)
    WHERE lower(f.file_name) LIKE '%.csv' OR lower(f.file_name) LIKE '%.xlsx'
), ranked AS (
    SELECT file_id, line_no,
           row_number() OVER (PARTITION BY row_number, framework_code, supplier_ruc, supplier_name, entity_ruc, entity_name, executing_unit, procedure, purchase_type, order_id, order_status, published_date, accepted_date, framework_agreement, supplier_ubigeo, catalog, category, product_description, product_brand, part_number, delivery_number, delivery_department, delivery_province, delivery_district, delivery_quantity, unit_price_pen, subtotal_pen
                              ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY row_number, framework_code, supplier_ruc, supplier_name, entity_ruc, entity_name, executing_unit, procedure, purchase_type, order_id, order_status, published_date, accepted_date, framework_agreement, supplier_ubigeo, catalog, category, product_description, product_brand, part_number, delivery_number, delivery_department, delivery_province, delivery_district, delivery_quantity, unit_price_pen, subtotal_pen) AS copies
    FROM lines
)
SELECT file_id, line_no, CAST(copies AS BIGINT) AS copies FROM ranked WHERE rn = 1
"""

KEEP_PRICED_COMPUTING_ROWS_SQL = """
WITH files AS (
    SELECT file_id,
           CASE WHEN lower(split_part(file_name, '.', -1)) = 'xlsx' OR starts_with(file_name, 'snapshot_')
                THEN 'dot' ELSE 'comma' END AS style,
           list_contains(list_transform(header, lambda h: trim(h, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), 'Precio Unitario') AS has_price,
           list_contains(list_transform(header, lambda h: trim(h, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), 'Categoría') AS has_category
    FROM export_files
    WHERE lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.xlsx'
), cells AS (
    SELECT r.file_id, r.line_no, f.style, f.has_price, f.has_category,
           trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END,
                (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS price,
           upper(trim(CASE WHEN r.category IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.category END,
                      (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS category
    FROM export_rows r JOIN files f USING (file_id)
), unprefixed AS (
    SELECT *, CASE WHEN starts_with(price, 'S/.') THEN trim(substr(price, 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))
                   ELSE price END AS p
    FROM cells
), canonical AS (
    SELECT *, CASE WHEN style = 'comma' THEN replace(replace(p, '.', ''), ',', '.') ELSE p END AS num
    FROM unprefixed
), amounts AS (
    SELECT *, CASE WHEN regexp_full_match(num, '-?[0-9]+([.][0-9]+)?')
                   THEN round(TRY_CAST(num AS DECIMAL(38, 10)), 2) END AS amount
    FROM canonical
)
SELECT file_id, line_no FROM amounts
WHERE (NOT has_price OR (amount IS NOT NULL AND amount <> 0 AND abs(amount) < 1e16))
  AND (NOT has_category OR coalesce(category IN ('COMPUTADORA DE ESCRITORIO', 'COMPUTADORA PORTATIL', 'COMPUTADORA TODO EN UNO', 'ESTACION DE TRABAJO', 'ESTACION DE TRABAJO PORTATIL'), false))
"""

NUMBERS_CTE = """
WITH files AS (
    SELECT file_id,
           CASE WHEN lower(split_part(file_name, '.', -1)) = 'xlsx' OR starts_with(file_name, 'snapshot_')
                THEN 'dot' ELSE 'comma' END AS style
    FROM export_files
    WHERE lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.xlsx'
), canonical AS (
    SELECT r.file_id, r.line_no,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.unit_price_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.unit_price_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_unit_price_pen,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.subtotal_pen IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.subtotal_pen END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_subtotal_pen,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.row_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.row_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_row_number,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.supplier_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.supplier_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_supplier_ruc,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.entity_ruc IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.entity_ruc END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_entity_ruc,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.delivery_number IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_number END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_delivery_number,
           CASE WHEN f.style = 'comma' THEN replace(replace(CASE WHEN starts_with(trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END, '.', ''), ',', '.') ELSE CASE WHEN starts_with(trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 'S/.') THEN trim(substr(trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), 4), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) ELSE trim(CASE WHEN r.delivery_quantity IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A') THEN NULL ELSE r.delivery_quantity END, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END END AS n_delivery_quantity
    FROM export_rows r JOIN files f USING (file_id)
)"""

PARSE_MONEY_COLUMNS_SQL = NUMBERS_CTE + """
SELECT file_id, line_no,
           CASE WHEN regexp_full_match(n_unit_price_pen, '-?[0-9]+([.][0-9]+)?') AND abs(round(TRY_CAST(n_unit_price_pen AS DECIMAL(38, 10)), 2)) < 1e16 THEN CAST(round(TRY_CAST(n_unit_price_pen AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS unit_price_pen,
           CASE WHEN regexp_full_match(n_subtotal_pen, '-?[0-9]+([.][0-9]+)?') AND abs(round(TRY_CAST(n_subtotal_pen AS DECIMAL(38, 10)), 2)) < 1e16 THEN CAST(round(TRY_CAST(n_subtotal_pen AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END AS subtotal_pen
FROM canonical
"""

PARSE_INTEGER_COLUMNS_SQL = NUMBERS_CTE + """
SELECT file_id, line_no,
           CASE WHEN regexp_full_match(n_row_number, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(n_row_number, '.', 1) AS BIGINT) END AS row_number,
           CASE WHEN regexp_full_match(n_supplier_ruc, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(n_supplier_ruc, '.', 1) AS BIGINT) END AS supplier_ruc,
           CASE WHEN regexp_full_match(n_entity_ruc, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(n_entity_ruc, '.', 1) AS BIGINT) END AS entity_ruc,
           CASE WHEN regexp_full_match(n_delivery_number, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(n_delivery_number, '.', 1) AS INTEGER) END AS delivery_number,
           CASE WHEN regexp_full_match(n_delivery_quantity, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(n_delivery_quantity, '.', 1) AS BIGINT) END AS delivery_quantity
FROM canonical
"""

ORACLES: dict[str, str] = {
    "parse_money_columns": PARSE_MONEY_COLUMNS_SQL,
    "parse_integer_columns": PARSE_INTEGER_COLUMNS_SQL,
    "keep_priced_computing_rows": KEEP_PRICED_COMPUTING_ROWS_SQL,
    "header_mapping": HEADER_MAPPING_SQL,
    "distinct_export_lines": DISTINCT_EXPORT_LINES_SQL,
    "export_format_dispatch": EXPORT_FORMAT_DISPATCH_SQL,
    "latest_export_file": LATEST_EXPORT_FILE_SQL,
}
