WITH entries AS (
    SELECT art_id, 1 AS listed FROM silver_products
    UNION ALL BY NAME SELECT art_id, qty_vendida, vr_venta_neto FROM sales_fact
    UNION ALL BY NAME SELECT art_id, qty_devuelta, motivo_cod FROM silver_returns
    UNION ALL BY NAME SELECT art_id, alerta_quiebre FROM inventory_fact
)
SELECT
    id_proveedor, razon_social, tiempo_repo_dias,
    count(listed) AS product_count,
    coalesce(sum(qty_vendida), 0)::BIGINT AS units_sold,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales,
    coalesce(sum(qty_devuelta), 0)::BIGINT AS units_returned,
    coalesce(sum(qty_devuelta) FILTER (motivo_cod = 'DEFECTO'), 0)::BIGINT AS defect_units,
    if(units_sold > 0, units_returned / units_sold, 0) AS return_rate,
    count(alerta_quiebre) AS stock_readings,
    count(*) FILTER (alerta_quiebre) AS stock_alerts
FROM silver_suppliers
LEFT JOIN silver_products USING (id_proveedor)
LEFT JOIN entries USING (art_id)
GROUP BY id_proveedor, razon_social, tiempo_repo_dias
