SELECT
    id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans,
    qty_vendida, precio_unitario_venta, descuento_aplicado,
    if(amount < 0, 0, amount)::DECIMAL(18, 2) AS vr_venta_neto,
    tipo_pago, canal_venta,
    coalesce(descuento_aplicado > 0, false) AS ind_descuento
FROM (
    SELECT *, qty_vendida * precio_unitario_venta - descuento_aplicado AS amount FROM silver_sales
)
