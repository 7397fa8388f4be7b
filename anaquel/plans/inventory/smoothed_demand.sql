WITH sold AS (
    SELECT art_id, id_tienda, fec_trans, sum(qty_vendida)::DOUBLE AS units
    FROM sales_fact
    WHERE art_id IS NOT NULL AND id_tienda IS NOT NULL AND fec_trans IS NOT NULL AND qty_vendida > 0
    GROUP BY ALL
),
spaced AS (
    SELECT *, (fec_trans - coalesce(
        lag(fec_trans) OVER (PARTITION BY art_id, id_tienda ORDER BY fec_trans),
        min(fec_trans) OVER () - 1
    ))::DOUBLE AS gap
    FROM sold
)
SELECT
    art_id, id_tienda,
    count(*) AS demand_days,
    list_reduce(list(units ORDER BY fec_trans), lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS smoothed_size,
    list_reduce(list(gap ORDER BY fec_trans), lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS smoothed_gap,
    smoothed_size / smoothed_gap AS daily_demand
FROM spaced
GROUP BY art_id, id_tienda
