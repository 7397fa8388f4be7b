WITH winners AS (
    SELECT *, qty_vendida * precio_unitario_venta - descuento_aplicado AS amount
    FROM trans_ventas_cambios
    QUALIFY row_number() OVER (PARTITION BY id_trans ORDER BY ts_cambio DESC, id_cambio DESC) = 1
)
SELECT *, NULL::BIGINT AS id_cambio FROM sales_fact ANTI JOIN winners USING (id_trans)
UNION ALL
SELECT
    id_trans, id_miembro, id_tienda, art_id, fec_trans, coalesce(hra_trans, 'SIN_DATO'),
    qty_vendida, precio_unitario_venta, descuento_aplicado,
    if(amount < 0, 0, amount)::DECIMAL(18, 2),
    coalesce(tipo_pago, 'SIN_DATO'), coalesce(canal_venta, 'SIN_DATO'),
    coalesce(descuento_aplicado > 0, false),
    id_cambio
FROM winners
WHERE operacion <> 'D'
