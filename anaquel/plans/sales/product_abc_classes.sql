WITH per_product AS (
    SELECT art_id, coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales
    FROM silver_products LEFT JOIN sales_fact USING (art_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER best_first AS sales_rank,
        sum(net_sales) OVER best_first AS so_far,
        sum(net_sales) OVER () AS overall
    FROM per_product
    WINDOW best_first AS (ORDER BY net_sales DESC, art_id)
)
SELECT
    art_id, net_sales, sales_rank,
    coalesce(so_far::DOUBLE / nullif(overall, 0)::DOUBLE, 0) AS cumulative_share,
    CASE
        WHEN (so_far - net_sales) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - net_sales) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
