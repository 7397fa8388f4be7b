SELECT * REPLACE (
    coalesce(hra_trans, 'SIN_DATO') AS hra_trans,
    coalesce(tipo_pago, 'SIN_DATO') AS tipo_pago,
    coalesce(canal_venta, 'SIN_DATO') AS canal_venta
)
FROM (SELECT DISTINCT * FROM trans_ventas)
