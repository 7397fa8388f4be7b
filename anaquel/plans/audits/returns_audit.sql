WITH running AS (
    SELECT r.*,
        (SELECT count(*) FROM silver_sales WHERE id_trans = id_trans_origen) AS sale_rows,
        CASE WHEN id_trans_origen IS NOT NULL THEN sum(coalesce(qty_devuelta, 0)) OVER (
            PARTITION BY id_trans_origen ORDER BY fec_devolucion NULLS LAST, id_devolucion
        ) END::BIGINT AS units_so_far
    FROM silver_returns r
)
SELECT
    id_devolucion,
    id_trans_origen,
    CASE
        WHEN sale_rows = 0 THEN 'no_sale'
        WHEN sale_rows > 1 THEN 'ambiguous_sale'
        ELSE concat_ws(',',
            CASE WHEN r.art_id <> s.art_id THEN 'other_product' END,
            CASE WHEN fec_devolucion < fec_trans THEN 'before_sale' END,
            CASE WHEN units_so_far > qty_vendida THEN 'over_returned' END
        )
    END AS findings,
    units_so_far
FROM running r LEFT JOIN silver_sales s ON id_trans = if(sale_rows = 1, id_trans_origen, NULL)
WHERE findings <> ''
