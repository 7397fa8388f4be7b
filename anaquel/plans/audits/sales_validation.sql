SELECT *
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN count(*) OVER (PARTITION BY id_trans) > 1 THEN 'key_conflict' END,
        CASE
            WHEN fec_trans IS NULL OR qty_vendida IS NULL OR precio_unitario_venta IS NULL
                OR descuento_aplicado IS NULL THEN 'missing_value'
        END,
        CASE WHEN qty_vendida <= 0 THEN 'bad_quantity' END,
        CASE WHEN precio_unitario_venta < 0 OR descuento_aplicado < 0 THEN 'negative_amount' END,
        if(art_id IN (SELECT art_id FROM mstr_articulos), NULL, 'unknown_product'),
        if(id_tienda IN (SELECT id_tienda FROM mstr_tiendas), NULL, 'unknown_store')
    ) AS reasons
    FROM (SELECT DISTINCT * FROM trans_ventas)
)
WHERE reasons <> ''
