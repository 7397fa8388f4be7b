SELECT table_name, row_count, control_total::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'dim_productos', count(*), coalesce(sum(precio_lista), 0) FROM product_dimension
    UNION ALL SELECT 'dim_tiendas', count(*), NULL FROM store_dimension
    UNION ALL SELECT 'dim_clientes', count(*), NULL FROM customer_dimension
    UNION ALL SELECT 'fact_ventas', count(*), coalesce(sum(vr_venta_neto), 0) FROM sales_fact
    UNION ALL SELECT 'fact_inventario', count(*), coalesce(sum(stock_disponible), 0)::BIGINT
        FROM inventory_fact
    UNION ALL SELECT 'referencias_riesgo_quiebre_7d', count(*),
        coalesce(sum(stock_disponible), 0)::BIGINT FROM stockout_risk
    UNION ALL SELECT 'fact_devoluciones', count(*), coalesce(sum(vr_devolucion_estimado), 0)
        FROM returns_fact
    UNION ALL SELECT 'kpi_devoluciones_patrones', count(*), coalesce(sum(valor_devolucion), 0)
        FROM return_patterns
    UNION ALL SELECT 'fact_rfm_clientes', count(*), coalesce(sum(monto), 0) FROM rfm_scores
    UNION ALL SELECT 'kpi_segmentos_rfm', count(*), coalesce(sum(monto_total), 0)
        FROM rfm_segment_summary
    UNION ALL SELECT 'kpi_conversion_canal_categoria', count(*), coalesce(sum(ventas_netas), 0)
        FROM channel_conversion
    UNION ALL SELECT 'kpi_ventas_diarias', count(*), coalesce(sum(ventas_netas), 0) FROM daily_sales
    UNION ALL SELECT 'vista_dashboard_ejecutivo', count(*), coalesce(sum(ventas_totales), 0)
        FROM executive_dashboard
) AS stored (table_name, row_count, control_total)
