WITH links (child_table, child_column, parent_table) AS (
    VALUES
        ('mstr_articulos', 'id_proveedor', 'mstr_proveedores'),
        ('trans_ventas', 'art_id', 'mstr_articulos'),
        ('trans_ventas', 'id_tienda', 'mstr_tiendas'),
        ('trans_ventas', 'id_miembro', 'crm_miembros'),
        ('mkt_visitas_canal', 'art_id', 'mstr_articulos'),
        ('mkt_visitas_canal', 'id_tienda', 'mstr_tiendas'),
        ('mkt_visitas_canal', 'id_miembro', 'crm_miembros'),
        ('inv_stock_diario', 'art_id', 'mstr_articulos'),
        ('inv_stock_diario', 'id_tienda', 'mstr_tiendas'),
        ('post_devoluciones', 'art_id', 'mstr_articulos'),
        ('post_devoluciones', 'id_tienda', 'mstr_tiendas'),
        ('post_devoluciones', 'id_trans_origen', 'trans_ventas')
),
used AS (
    SELECT *, true AS is_row
    FROM (
        SELECT 'mstr_articulos' AS child_table, id_proveedor FROM silver_products
        UNION ALL BY NAME
        SELECT 'trans_ventas' AS child_table, art_id, id_tienda, id_miembro FROM silver_sales
        UNION ALL BY NAME
        SELECT 'mkt_visitas_canal' AS child_table, art_id, id_tienda, id_miembro FROM silver_visits
        UNION ALL BY NAME
        SELECT 'inv_stock_diario' AS child_table, art_id, id_tienda FROM silver_stock
        UNION ALL BY NAME
        SELECT 'post_devoluciones' AS child_table, art_id, id_tienda, id_trans_origen
        FROM silver_returns
    )
    UNPIVOT INCLUDE NULLS (
        id FOR child_column IN (id_proveedor, art_id, id_tienda, id_miembro, id_trans_origen)
    )
),
known (parent_table, id, is_known) AS (
    SELECT 'mstr_proveedores', id_proveedor, true FROM mstr_proveedores
    UNION SELECT 'mstr_articulos', art_id, true FROM mstr_articulos
    UNION SELECT 'mstr_tiendas', id_tienda, true FROM mstr_tiendas
    UNION SELECT 'crm_miembros', id_miembro, true FROM crm_miembros
    UNION SELECT 'trans_ventas', id_trans, true FROM trans_ventas
)
SELECT
    child_table, child_column, parent_table,
    count(is_row) AS row_count,
    count(is_row) - count(id) AS null_rows,
    count(id) FILTER (is_known IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (is_known IS NULL) AS orphan_keys
FROM links
LEFT JOIN used USING (child_table, child_column)
LEFT JOIN known USING (parent_table, id)
GROUP BY ALL
