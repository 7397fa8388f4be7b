SELECT
    fec_trans, pais, id_tienda, nom_tienda, canal_venta, id_categ_n1 AS categoria,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS ventas_totales,
    count(*) AS cantidad_ventas,
    coalesce(sum(qty_vendida), 0)::BIGINT AS unidades_vendidas,
    coalesce(sum(vr_venta_neto), 0)::DOUBLE / count(*) AS ticket_promedio
FROM reportable_sales
WHERE pais IS NOT NULL
GROUP BY ALL
