SELECT
    id_miembro, art_id, fec_visita AS cart_date,
    count(*) AS cart_visits,
    last(canal_visita ORDER BY id_visita) AS canal_visita
FROM silver_visits v
WHERE tipo_interaccion = 'Carrito' AND id_miembro IS NOT NULL AND art_id IS NOT NULL
    AND fec_visita + 7 < (SELECT max(fec_trans) FROM trans_ventas)
    AND NOT EXISTS (
        SELECT 1 FROM trans_ventas s
        WHERE s.id_miembro = v.id_miembro AND s.art_id = v.art_id
            AND fec_trans BETWEEN fec_visita AND fec_visita + 7
    )
GROUP BY id_miembro, art_id, fec_visita
