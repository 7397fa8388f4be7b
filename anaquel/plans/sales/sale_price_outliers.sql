SELECT
    id_trans, art_id, fec_trans, precio_unitario_venta, priced_sales, median_price,
    if(precio_unitario_venta > median_price, 'high', 'low') AS direction
FROM sales_fact
JOIN (
    SELECT
        art_id,
        count(precio_unitario_venta) AS priced_sales,
        median(precio_unitario_venta::DECIMAL(19, 3))::DECIMAL(19, 3) AS median_price
    FROM sales_fact
    GROUP BY ALL
) USING (art_id)
WHERE priced_sales >= 5 AND median_price > 0
    AND (precio_unitario_venta > 3 * median_price OR 3 * precio_unitario_venta < median_price)
