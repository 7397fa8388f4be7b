SELECT
    grouping(period, country, channel, category)::INTEGER AS level_mask,
    coalesce(period, 'ALL') AS sale_month,
    coalesce(country, 'ALL') AS id_pais,
    coalesce(channel, 'ALL') AS canal_venta,
    coalesce(category, 'ALL') AS id_categ_n1,
    count(*) AS sale_count,
    coalesce(sum(qty_vendida), 0)::BIGINT AS units,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales,
    count(DISTINCT id_miembro) AS buyers
FROM (
    SELECT
        strftime(fec_trans, '%Y-%m') AS period, id_pais AS country, canal_venta AS channel,
        id_categ_n1 AS category, qty_vendida, vr_venta_neto, id_miembro
    FROM reportable_sales
)
GROUP BY CUBE (period, country, channel, category)
HAVING count(*) > 0
