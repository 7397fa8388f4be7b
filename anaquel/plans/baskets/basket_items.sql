SELECT DISTINCT
    dense_rank() OVER (ORDER BY id_miembro, id_tienda, fec_trans, hra_trans) AS basket, art_id
FROM trans_ventas
WHERE id_miembro IS NOT NULL AND id_tienda IS NOT NULL AND fec_trans IS NOT NULL
    AND hra_trans IS NOT NULL AND art_id IS NOT NULL
