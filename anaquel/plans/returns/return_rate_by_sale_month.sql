WITH sold AS (
    SELECT *, date_trunc('month', fec_trans)::DATE AS month_start
    FROM (SELECT * FROM sales_fact QUALIFY count(*) OVER (PARTITION BY id_trans) = 1)
    JOIN silver_products USING (art_id)
    WHERE fec_trans IS NOT NULL
),
entries AS (
    SELECT month_start, id_categ_n1, qty_vendida, vr_venta_neto FROM sold
    UNION ALL BY NAME
    SELECT month_start, id_categ_n1, qty_devuelta, vr_reembolso, fec_devolucion - fec_trans AS delay
    FROM sold JOIN silver_returns ON id_trans_origen = id_trans
    WHERE estado_devolucion = 'Aprobada'
)
SELECT
    month_start, id_categ_n1,
    coalesce(sum(qty_vendida), 0)::BIGINT AS units_sold,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales,
    coalesce(sum(qty_devuelta), 0)::BIGINT AS units_returned,
    coalesce(sum(qty_devuelta) FILTER (delay BETWEEN 0 AND 7), 0)::BIGINT AS units_returned_7d,
    coalesce(sum(qty_devuelta) FILTER (delay BETWEEN 0 AND 30), 0)::BIGINT AS units_returned_30d,
    coalesce(sum(vr_reembolso), 0)::DECIMAL(28, 2) AS refunds,
    (net_sales - refunds)::DECIMAL(28, 2) AS net_after_refunds,
    if(units_sold > 0, units_returned / units_sold, 0) AS return_rate
FROM entries
GROUP BY month_start, id_categ_n1
