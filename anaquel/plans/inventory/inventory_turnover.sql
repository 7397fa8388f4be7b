WITH span AS (
    SELECT max(fec_snapshot) - 27 AS first_day, max(fec_snapshot) AS last_day FROM inv_stock_diario
),
stocked AS (
    SELECT art_id, id_tienda, avg(greatest(stock_fisico, 0)) AS mean_stock
    FROM daily_readings
    WHERE stock_fisico IS NOT NULL AND fec_snapshot >= (SELECT first_day FROM span)
    GROUP BY art_id, id_tienda
),
sold AS (
    SELECT art_id, id_tienda, sum(qty_vendida) AS units
    FROM sales_fact
    WHERE fec_trans BETWEEN (SELECT first_day FROM span) AND (SELECT last_day FROM span)
    GROUP BY art_id, id_tienda
),
totals AS (
    SELECT
        id_tienda,
        id_categ_n1,
        count(*) AS shelves,
        sum(mean_stock) AS mean_stock,
        coalesce(sum(units), 0)::BIGINT AS units_sold
    FROM stocked
    LEFT JOIN sold USING (art_id, id_tienda)
    JOIN silver_products USING (art_id)
    GROUP BY id_tienda, id_categ_n1
)
SELECT
    *,
    CASE WHEN mean_stock > 0 THEN units_sold / mean_stock END AS turns,
    CASE WHEN units_sold > 0 THEN mean_stock * 28 / units_sold END AS days_of_stock
FROM totals
