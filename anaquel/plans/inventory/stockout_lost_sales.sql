WITH episodes AS (
    SELECT
        e.art_id,
        e.id_tienda,
        e.days_out,
        greatest(greatest(h.units_14d, 0) * e.days_out - 14 * greatest(sum(s.qty_vendida), 0), 0)
            ::BIGINT AS unit_days
    FROM stockout_episodes e
    JOIN inventory_cover_history h
        ON h.art_id = e.art_id AND h.id_tienda = e.id_tienda AND h.fec_snapshot = e.first_empty
    LEFT JOIN silver_sales s
        ON s.art_id = e.art_id AND s.id_tienda = e.id_tienda AND s.fec_trans > e.first_empty
        AND s.fec_trans <= coalesce(e.restocked_on, e.last_empty)
    GROUP BY e.art_id, e.id_tienda, e.first_empty, e.days_out, h.units_14d
)
SELECT
    id_tienda,
    id_categ_n1,
    count(*) AS episodes,
    sum(days_out)::BIGINT AS days_out,
    sum(unit_days)::DOUBLE / 14 AS lost_units,
    coalesce(sum(unit_days * precio_lista), 0)::DOUBLE / 14 AS lost_list_value
FROM episodes
JOIN silver_products USING (art_id)
GROUP BY id_tienda, id_categ_n1
