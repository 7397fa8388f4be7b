SELECT *,
    (net_sales - 0.70 * list_value)::DECIMAL(32, 4) AS estimated_margin,
    if(list_value > 0, net_sales::DOUBLE / list_value::DOUBLE, 0) AS price_realisation
FROM (
    SELECT
        date_trunc('month', fec_trans)::DATE AS month_start, id_categ_n1, canal_venta,
        count(*) AS sale_count,
        count(*) FILTER (descuento_aplicado > 0) AS discounted_count,
        sum(qty_vendida * precio_lista)::DECIMAL(28, 2) AS list_value,
        sum(qty_vendida * precio_unitario_venta)::DECIMAL(28, 2) AS gross_sales,
        sum(vr_venta_neto)::DECIMAL(28, 2) AS net_sales
    FROM sales_fact JOIN silver_products USING (art_id)
    WHERE fec_trans IS NOT NULL AND vr_venta_neto IS NOT NULL AND precio_lista IS NOT NULL
    GROUP BY ALL
)
