SELECT
    id_miembro,
    min(fec_visita) AS first_day,
    max(fec_visita) AS last_day,
    count(*) AS visits,
    count(*) FILTER (tipo_interaccion = 'Carrito') AS cart_visits,
    first(canal_visita ORDER BY fec_visita, id_visita) AS entry_channel
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY id_miembro ORDER BY fec_visita)::INTEGER AS day_no
    FROM silver_visits
    WHERE id_miembro IS NOT NULL AND fec_visita IS NOT NULL
)
GROUP BY id_miembro, fec_visita - day_no
