SELECT
    date_trunc('week', fec_visita)::DATE AS week_start, canal, categoria,
    count(*) AS visits,
    count(*) FILTER (converts) AS converted_visits,
    count(DISTINCT id_miembro) AS visitors,
    count(DISTINCT id_miembro) FILTER (converts) AS converted_visitors,
    converted_visitors / visitors AS conversion_rate
FROM (
    SELECT v.*, EXISTS (
        SELECT 1 FROM categorised_sales s
        WHERE s.id_miembro = v.id_miembro AND s.canal = v.canal AND s.categoria = v.categoria
            AND fec_trans BETWEEN fec_visita AND fec_visita + 7
    ) AS converts
    FROM categorised_visits v
    WHERE id_miembro IS NOT NULL AND fec_visita IS NOT NULL
)
GROUP BY week_start, canal, categoria
