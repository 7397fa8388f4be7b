WITH offers AS (
    SELECT
        integers[1] AS art_id, texts[2] AS cod_barra, texts[3] AS desc_art, texts[4] AS id_categ_n1,
        integers[5] AS id_categ_n2, integers[6] AS id_categ_n3, integers[7] AS id_proveedor,
        amounts[8] AS precio_lista, reals[9] AS peso_kg, texts[10] AS unid_medida,
        flags[11] AS activo, dates[12] AS fec_alta
    FROM csv_typed_records
    WHERE tabla = 'mstr_articulos' AND len(fields) = 12 AND art_id IS NOT NULL
        AND (fields[5] = '' OR id_categ_n2 IS NOT NULL)
        AND (fields[6] = '' OR id_categ_n3 IS NOT NULL)
        AND (fields[7] = '' OR id_proveedor IS NOT NULL)
        AND (fields[8] = '' OR precio_lista IS NOT NULL)
        AND (fields[9] = '' OR peso_kg IS NOT NULL)
        AND (fields[11] = '' OR activo IS NOT NULL)
        AND (fields[12] = '' OR fec_alta IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY art_id ORDER BY archivo DESC, num_linea DESC) = 1
)
SELECT *, if(art_id IN (SELECT art_id FROM mstr_articulos), 'updated', 'inserted') AS action
FROM offers
UNION ALL
SELECT DISTINCT *, 'kept' FROM mstr_articulos ANTI JOIN offers USING (art_id)
