WITH judged AS (
    SELECT id_trans, vr_venta_neto,
        CASE
            WHEN fec_trans IS NULL THEN 'no_date'
            WHEN p.art_id IS NULL THEN 'no_product'
            WHEN s.id_tienda IS NULL THEN 'no_store'
            WHEN s.pais IS NULL THEN 'unknown_country'
            ELSE 'complete'
        END AS outcome
    FROM sales_fact f
    LEFT JOIN silver_products p ON p.art_id = f.art_id
    LEFT JOIN store_dimension s ON s.id_tienda = f.id_tienda
)
SELECT
    outcome,
    count(id_trans) AS sale_count,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS fact_net,
    if(outcome IN ('complete', 'unknown_country'), fact_net, 0) AS daily_kpi_net,
    if(outcome = 'complete', fact_net, 0) AS dashboard_net
FROM (
    SELECT unnest(['no_date', 'no_product', 'no_store', 'unknown_country', 'complete']) AS outcome
)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
