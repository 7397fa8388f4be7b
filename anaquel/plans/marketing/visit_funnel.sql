WITH started AS (
    SELECT id_miembro, art_id, categoria, min(fec_visita) AS viewed_on
    FROM categorised_visits
    WHERE tipo_interaccion = 'Vista producto' AND id_miembro IS NOT NULL AND fec_visita IS NOT NULL
    GROUP BY ALL
),
with_cart AS (
    SELECT j.*, (
        SELECT min(fec_visita) FROM mkt_visitas_canal v
        WHERE v.id_miembro = j.id_miembro AND v.art_id = j.art_id
            AND tipo_interaccion = 'Carrito' AND fec_visita >= viewed_on
    ) AS carted_on
    FROM started j
),
with_sale AS (
    SELECT j.*, (
        SELECT min(fec_trans) FROM trans_ventas s
        WHERE s.id_miembro = j.id_miembro AND s.art_id = j.art_id AND fec_trans >= carted_on
    ) AS bought_on
    FROM with_cart j
)
SELECT
    categoria AS id_categ_n1,
    count(*) AS viewed,
    count(carted_on) AS carted,
    count(bought_on) AS bought,
    count(bought_on) / count(*) AS buy_rate,
    avg(bought_on - viewed_on) AS mean_days_to_buy
FROM with_sale
GROUP BY ALL
