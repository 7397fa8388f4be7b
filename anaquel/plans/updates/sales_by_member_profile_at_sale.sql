WITH profiled AS (
    SELECT s.*, rango_edad, canal_pref, present
    FROM (SELECT *, row_number() OVER () AS sale_no FROM sales_fact WHERE fec_trans IS NOT NULL) s
    JOIN member_states m
        ON m.id_miembro = s.id_miembro AND (ts_cambio IS NULL OR ts_cambio < fec_trans::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY sale_no ORDER BY ts_cambio DESC NULLS LAST, id_cambio DESC
    ) = 1
)
SELECT
    date_trunc('month', fec_trans)::DATE AS month_start, rango_edad, canal_pref,
    count(*) AS sale_count,
    count(DISTINCT id_miembro) AS buyers,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales
FROM profiled
WHERE present
GROUP BY ALL
