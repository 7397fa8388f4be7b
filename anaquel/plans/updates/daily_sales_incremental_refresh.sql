WITH touched AS (
    SELECT fec_trans, true AS is_touched
    FROM trans_ventas SEMI JOIN trans_ventas_cambios USING (id_trans)
    UNION
    SELECT fec_trans, true FROM sales_fact_upsert WHERE id_cambio IS NOT NULL
)
SELECT
    fec_trans, id_pais, canal_venta, id_categ_n1,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS ventas_netas,
    coalesce(sum(qty_vendida), 0)::BIGINT AS unidades_vendidas,
    count(*) AS transacciones,
    avg(descuento_aplicado)::DOUBLE AS descuento_promedio,
    is_touched IS NOT NULL AS refreshed
FROM sales_fact_upsert
JOIN silver_products USING (art_id)
JOIN silver_stores USING (id_tienda)
LEFT JOIN touched USING (fec_trans)
WHERE fec_trans IS NOT NULL
GROUP BY ALL
