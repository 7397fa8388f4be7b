WITH store_days AS (
    SELECT id_tienda, unnest(
        (SELECT generate_series(min(fec_trans), max(fec_trans), INTERVAL 1 DAY) FROM sales_fact)
    )::DATE AS calendar_date
    FROM silver_stores
),
totals AS (
    SELECT
        d.id_tienda,
        calendar_date,
        coalesce(sum(vr_venta_neto) FILTER (fec_trans = calendar_date), 0) AS today,
        coalesce(sum(vr_venta_neto) FILTER (calendar_date - fec_trans < 7), 0) AS one_week,
        coalesce(sum(vr_venta_neto) FILTER (calendar_date - fec_trans < 28), 0) AS four_weeks,
        coalesce(sum(vr_venta_neto) FILTER (fec_trans >= date_trunc('month', calendar_date)), 0)
            AS this_month,
        sum(vr_venta_neto) FILTER (calendar_date - fec_trans BETWEEN 7 AND 13) AS week_before
    FROM store_days d
    LEFT JOIN sales_fact f
        ON f.id_tienda = d.id_tienda AND fec_trans BETWEEN calendar_date - 30 AND calendar_date
    GROUP BY ALL
)
SELECT
    id_tienda,
    calendar_date,
    today::DECIMAL(28, 2) AS net_sales,
    one_week::DECIMAL(28, 2) AS net_7d,
    four_weeks::DECIMAL(28, 2) AS net_28d,
    this_month::DECIMAL(28, 2) AS month_to_date,
    (one_week - week_before)::DOUBLE / nullif(week_before, 0)::DOUBLE AS week_change
FROM totals
