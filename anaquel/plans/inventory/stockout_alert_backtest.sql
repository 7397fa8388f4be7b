WITH judged AS (
    SELECT r.art_id, r.id_tienda, r.fec_snapshot, bool_or(later.stock_fisico <= 0) AS ran_out
    FROM daily_readings r
    JOIN daily_readings later
        ON later.art_id = r.art_id AND later.id_tienda = r.id_tienda
        AND later.fec_snapshot - r.fec_snapshot BETWEEN 1 AND 7
    WHERE r.stock_fisico > 0 AND later.stock_fisico IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_categ_n1,
    count(*) FILTER (alerta_quiebre AND ran_out) AS hits,
    count(*) FILTER (alerta_quiebre AND NOT ran_out) AS false_alarms,
    count(*) FILTER (NOT alerta_quiebre AND ran_out) AS misses,
    count(*) FILTER (NOT alerta_quiebre AND NOT ran_out) AS quiet,
    coalesce(hits / nullif(hits + false_alarms, 0), 0) AS alert_precision,
    coalesce(hits / nullif(hits + misses, 0), 0) AS alert_recall
FROM judged
JOIN inventory_cover_history USING (art_id, id_tienda, fec_snapshot)
JOIN silver_products USING (art_id)
GROUP BY id_categ_n1
