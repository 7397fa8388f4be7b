SELECT
    id_devolucion, id_trans, fec_devolucion,
    (fec_devolucion - fec_trans)::INTEGER AS days_to_return,
    qty_devuelta, precio_unitario_venta, canal_venta,
    (qty_devuelta * precio_unitario_venta)::DECIMAL(18, 2) AS vr_devolucion_estimado
FROM silver_returns JOIN silver_sales ON id_trans = id_trans_origen
WHERE days_to_return BETWEEN 0 AND 30
