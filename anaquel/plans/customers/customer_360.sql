WITH purchases AS (
    SELECT
        id_miembro,
        count(*) AS sales,
        sum(vr_venta_neto) AS net,
        min(fec_trans) AS first_sale,
        max(fec_trans) AS last_sale,
        count(DISTINCT fec_trans) AS dates,
        nullif(max(gap), 0)::INTEGER AS longest_gap_days,
        first(canal_venta ORDER BY channel_uses DESC, canal_venta) AS main_channel
    FROM (
        SELECT *,
            fec_trans - lag(fec_trans) OVER (PARTITION BY id_miembro ORDER BY fec_trans) AS gap,
            count(*) OVER (PARTITION BY id_miembro, canal_venta) AS channel_uses
        FROM sales_fact
    )
    GROUP BY ALL
),
browsing AS (
    SELECT id_miembro, count(*) AS visits, max(fec_visita) AS last_visit
    FROM silver_visits
    GROUP BY ALL
),
refunded AS (
    SELECT id_miembro, count(*) AS returned, sum(vr_reembolso) AS refund
    FROM silver_returns
    JOIN (SELECT DISTINCT id_trans, id_miembro FROM trans_ventas) ON id_trans = id_trans_origen
    GROUP BY ALL
)
SELECT
    id_miembro,
    coalesce(sales, 0) AS sale_count,
    coalesce(net, 0)::DECIMAL(28, 2) AS net_sales,
    first_sale, last_sale,
    coalesce(dates, 0) AS purchase_days,
    longest_gap_days, main_channel,
    coalesce(visits, 0) AS visit_count,
    last_visit,
    coalesce(returned, 0) AS return_count,
    coalesce(refund, 0)::DECIMAL(28, 2) AS refunds
FROM silver_members
LEFT JOIN purchases USING (id_miembro)
LEFT JOIN browsing USING (id_miembro)
LEFT JOIN refunded USING (id_miembro)
