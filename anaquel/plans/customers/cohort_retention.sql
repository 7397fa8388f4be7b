WITH purchases AS (
    SELECT *, date_trunc('month', min(fec_trans) OVER (PARTITION BY id_miembro))::DATE AS cohort
    FROM sales_fact
    WHERE id_miembro IS NOT NULL AND fec_trans IS NOT NULL
),
cohort_months AS (
    SELECT
        cohort AS cohort_month,
        unnest(generate_series(0, datediff('month', cohort, (SELECT max(fec_trans) FROM purchases))))
            ::INTEGER AS months_since,
        cohort_size
    FROM (SELECT cohort, count(DISTINCT id_miembro) AS cohort_size FROM purchases GROUP BY ALL)
)
SELECT *,
    (sum(net_sales) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(28, 2)
        AS cumulative_net
FROM (
    SELECT
        cohort_month, months_since, cohort_size,
        count(DISTINCT id_miembro) AS buyers,
        buyers / cohort_size AS retention,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales
    FROM cohort_months
    LEFT JOIN purchases
        ON cohort = cohort_month AND datediff('month', cohort, fec_trans) = months_since
    GROUP BY cohort_month, months_since, cohort_size
)
