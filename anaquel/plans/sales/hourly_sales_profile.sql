WITH trade AS (
    SELECT
        id_tienda,
        isodow(fec_trans)::INTEGER AS weekday_no,
        CASE
            WHEN regexp_full_match(hra_trans, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            THEN hra_trans[1:2]::INTEGER ELSE -1
        END AS hour_no,
        count(*) AS sale_count,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales
    FROM sales_fact
    WHERE id_tienda IS NOT NULL AND fec_trans IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sale_count / sum(sale_count) OVER (PARTITION BY id_tienda) AS store_share,
    hour_no >= 0 AND NOT EXISTS (
        SELECT 1 FROM trade o
        WHERE o.id_tienda = t.id_tienda AND o.weekday_no = t.weekday_no AND o.hour_no >= 0
            AND (o.sale_count, -o.hour_no) > (t.sale_count, -t.hour_no)
    ) AS is_peak
FROM trade t
