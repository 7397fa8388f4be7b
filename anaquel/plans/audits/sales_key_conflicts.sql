SELECT id_trans, deliveries, versions, differing_columns, min_net, max_net
FROM (
    SELECT
        id_trans,
        count(*) AS deliveries,
        concat_ws(',',
            CASE WHEN count(DISTINCT [id_miembro]) > 1 THEN 'id_miembro' END,
            CASE WHEN count(DISTINCT [id_tienda]) > 1 THEN 'id_tienda' END,
            CASE WHEN count(DISTINCT [art_id]) > 1 THEN 'art_id' END,
            CASE WHEN count(DISTINCT [fec_trans]) > 1 THEN 'fec_trans' END,
            CASE WHEN count(DISTINCT [hra_trans]) > 1 THEN 'hra_trans' END,
            CASE WHEN count(DISTINCT [qty_vendida]) > 1 THEN 'qty_vendida' END,
            CASE WHEN count(DISTINCT [precio_unitario_venta]) > 1 THEN 'precio_unitario_venta' END,
            CASE WHEN count(DISTINCT [descuento_aplicado]) > 1 THEN 'descuento_aplicado' END,
            CASE WHEN count(DISTINCT [tipo_pago]) > 1 THEN 'tipo_pago' END,
            CASE WHEN count(DISTINCT [canal_venta]) > 1 THEN 'canal_venta' END
        ) AS differing_columns
    FROM trans_ventas
    GROUP BY ALL
)
JOIN (
    SELECT
        id_trans, count(*) AS versions, min(vr_venta_neto) AS min_net, max(vr_venta_neto) AS max_net
    FROM sales_fact
    GROUP BY ALL
) USING (id_trans)
WHERE deliveries > 1
