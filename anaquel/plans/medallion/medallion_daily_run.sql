SELECT
    layer,
    table_name,
    row_count,
    (SELECT if(bool_and(all_passed), 'PASSED', 'FAILED') FROM quality_report) AS quality,
    (SELECT bool_and(volume_alert) FROM quality_report) AS volume_alert
FROM (
    SELECT 'bronze', 'mstr_proveedores', count(*) FROM mstr_proveedores
    UNION ALL SELECT 'bronze', 'mstr_tiendas', count(*) FROM mstr_tiendas
    UNION ALL SELECT 'bronze', 'mstr_articulos', count(*) FROM mstr_articulos
    UNION ALL SELECT 'bronze', 'crm_miembros', count(*) FROM crm_miembros
    UNION ALL SELECT 'bronze', 'trans_ventas', count(*) FROM trans_ventas
    UNION ALL SELECT 'bronze', 'mkt_visitas_canal', count(*) FROM mkt_visitas_canal
    UNION ALL SELECT 'bronze', 'inv_stock_diario', count(*) FROM inv_stock_diario
    UNION ALL SELECT 'bronze', 'post_devoluciones', count(*) FROM post_devoluciones
    UNION ALL SELECT 'silver', 'mstr_proveedores', count(*) FROM silver_suppliers
    UNION ALL SELECT 'silver', 'mstr_tiendas', count(*) FROM silver_stores
    UNION ALL SELECT 'silver', 'mstr_articulos', count(*) FROM silver_products
    UNION ALL SELECT 'silver', 'crm_miembros', count(*) FROM silver_members
    UNION ALL SELECT 'silver', 'trans_ventas', count(*) FROM silver_sales
    UNION ALL SELECT 'silver', 'mkt_visitas_canal', count(*) FROM silver_visits
    UNION ALL SELECT 'silver', 'inv_stock_diario', count(*) FROM silver_stock
    UNION ALL SELECT 'silver', 'post_devoluciones', count(*) FROM silver_returns
    UNION ALL SELECT 'gold', table_name, row_count FROM gold_build
) AS stored (layer, table_name, row_count)
