SELECT
    month_start, id_pais, id_categ_n1,
    (row_number() OVER (market ORDER BY net_sales DESC, art_id))::INTEGER AS sales_rank,
    art_id, net_sales, units,
    coalesce(net_sales::DOUBLE / nullif(sum(net_sales) OVER market, 0)::DOUBLE, 0) AS share
FROM (
    SELECT
        date_trunc('month', fec_trans)::DATE AS month_start, id_pais, id_categ_n1, art_id,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales,
        coalesce(sum(qty_vendida), 0)::BIGINT AS units
    FROM reportable_sales
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY month_start, id_pais, id_categ_n1)
QUALIFY sales_rank <= 10
