SELECT
    fec_trans, id_pais, canal_venta, id_categ_n1,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS ventas_netas,
    coalesce(sum(qty_vendida), 0)::BIGINT AS unidades_vendidas,
    count(*) AS transacciones,
    avg(descuento_aplicado)::DOUBLE AS descuento_promedio
FROM reportable_sales
GROUP BY ALL
