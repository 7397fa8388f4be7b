WITH typed AS (
    SELECT
        id_linea,
        integers[1] AS id_trans, integers[2] AS id_miembro, integers[3] AS id_tienda,
        integers[4] AS art_id, dates[5] AS fec_trans, texts[6] AS hra_trans,
        integers[7] AS qty_vendida, amounts[8] AS precio_unitario_venta,
        amounts[9] AS descuento_aplicado, texts[10] AS tipo_pago, texts[11] AS canal_venta,
        concat_ws(',',
            CASE WHEN fields[1] <> '' AND id_trans IS NULL THEN 'id_trans' END,
            CASE WHEN fields[2] <> '' AND id_miembro IS NULL THEN 'id_miembro' END,
            CASE WHEN fields[3] <> '' AND id_tienda IS NULL THEN 'id_tienda' END,
            CASE WHEN fields[4] <> '' AND art_id IS NULL THEN 'art_id' END,
            CASE WHEN fields[5] <> '' AND fec_trans IS NULL THEN 'fec_trans' END,
            CASE WHEN fields[7] <> '' AND qty_vendida IS NULL THEN 'qty_vendida' END,
            CASE
                WHEN fields[8] <> '' AND precio_unitario_venta IS NULL THEN 'precio_unitario_venta'
            END,
            CASE WHEN fields[9] <> '' AND descuento_aplicado IS NULL THEN 'descuento_aplicado' END
        ) AS bad_columns
    FROM csv_typed_records
    WHERE len(fields) = 11
)
SELECT
    id_linea,
    CASE
        WHEN bad_columns IS NULL THEN 'malformed' WHEN id_trans IS NULL THEN 'no_key'
        WHEN bad_columns <> '' THEN 'coerced' ELSE 'ok'
    END AS status,
    bad_columns,
    typed.* EXCLUDE (id_linea, bad_columns)
FROM landing_csv LEFT JOIN typed USING (id_linea)
WHERE tabla = 'trans_ventas' AND num_linea <> 1 AND linea <> ''
