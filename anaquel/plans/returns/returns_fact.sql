SELECT
    r.*, f.precio_unitario_venta, f.canal_venta, p.id_categ_n1, p.id_proveedor, p.razon_social,
    CASE motivo_cod
        WHEN 'DEFECTO' THEN 'Producto defectuoso'
        WHEN 'TALLA' THEN 'Problema de talla'
        WHEN 'GARANTIA' THEN 'Garantia'
        WHEN 'CLIENTE' THEN 'Decision del cliente'
        WHEN 'OTRO' THEN 'Otro motivo'
        ELSE 'No informado'
    END AS motivo_desc,
    (qty_devuelta * precio_unitario_venta)::DECIMAL(18, 2) AS vr_devolucion_estimado
FROM silver_returns r
LEFT JOIN sales_fact f ON f.id_trans = r.id_trans_origen
LEFT JOIN product_dimension p ON p.art_id = r.art_id
