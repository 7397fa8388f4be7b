SELECT *,
    if(unidades_vendidas > 0, unidades_devueltas / unidades_vendidas, 0) AS tasa_devolucion_unidades
FROM (
    SELECT
        motivo_desc, id_categ_n1, id_proveedor, razon_social, canal_devolucion,
        count(*) AS devoluciones,
        coalesce(sum(qty_devuelta), 0)::BIGINT AS unidades_devueltas,
        coalesce(sum(vr_devolucion_estimado), 0)::DECIMAL(28, 2) AS valor_devolucion
    FROM returns_fact
    WHERE id_proveedor IN (SELECT id_proveedor FROM mstr_proveedores)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        id_categ_n1, id_proveedor, canal_venta AS canal_devolucion,
        count(*) AS transacciones_venta,
        coalesce(sum(qty_vendida), 0)::BIGINT AS unidades_vendidas,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS ventas_netas
    FROM sales_fact JOIN silver_products USING (art_id)
    GROUP BY ALL
) USING (id_categ_n1, id_proveedor, canal_devolucion)
