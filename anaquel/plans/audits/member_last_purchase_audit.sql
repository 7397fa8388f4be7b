WITH last_sales AS (
    SELECT id_miembro, max(fec_trans) AS last_sale FROM trans_ventas GROUP BY id_miembro
)
SELECT
    id_miembro,
    fec_ultima_compra,
    last_sale,
    (last_sale - fec_ultima_compra)::INTEGER AS days_behind,
    CASE
        WHEN last_sale IS NULL THEN 'no_sale'
        WHEN fec_ultima_compra IS NULL THEN 'not_recorded'
        WHEN fec_ultima_compra < last_sale THEN 'behind'
        ELSE 'ahead'
    END AS finding
FROM silver_members
LEFT JOIN last_sales USING (id_miembro)
WHERE fec_ultima_compra IS DISTINCT FROM last_sale
