-- The scores as of every Sunday, of the latest sale date, and of 90 days before that date.
WITH anchors AS (
    SELECT anchor::DATE AS anchor
    FROM (
        SELECT unnest(generate_series(min(fec_trans), max(fec_trans), INTERVAL 1 DAY)) AS anchor
        FROM sales_fact
    )
    WHERE isodow(anchor) = 7
    UNION SELECT unnest([max(fec_trans), max(fec_trans) - 90]) FROM sales_fact
),
measures AS (
    SELECT
        anchor, id_miembro,
        max(fec_trans) AS ultima_transaccion,
        count(*) AS frecuencia,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS monto,
        (anchor - max(fec_trans))::INTEGER AS recency
    FROM anchors JOIN sales_fact ON fec_trans BETWEEN anchor - 90 AND anchor
    WHERE id_miembro IS NOT NULL
    GROUP BY anchor, id_miembro
),
ranked AS (
    SELECT *,
        greatest(count(*) OVER peers - 1, 1) AS steps,
        row_number() OVER (peers ORDER BY recency, id_miembro) - 1 AS r,
        row_number() OVER (peers ORDER BY frecuencia, id_miembro) - 1 AS f,
        row_number() OVER (peers ORDER BY monto, id_miembro) - 1 AS m
    FROM measures
    WINDOW peers AS (PARTITION BY anchor)
),
scored AS (
    SELECT *,
        6 - greatest(1, ceil(5 * r / steps))::INTEGER AS score_r,
        greatest(1, ceil(5 * f / steps))::INTEGER AS score_f,
        greatest(1, ceil(5 * m / steps))::INTEGER AS score_m,
        score_r + score_f + score_m AS puntaje_rfm
    FROM ranked
)
SELECT
    id_miembro, ultima_transaccion, frecuencia, monto, recency, score_r, score_f, score_m,
    format('R{}-F{}-M{}', score_r, score_f, score_m) AS segmento_rfm,
    puntaje_rfm,
    ['Bajo valor', 'En riesgo', 'Potencial', 'Alto valor', 'Champions'][greatest(1, ceil(
        5 * (row_number() OVER (PARTITION BY anchor ORDER BY puntaje_rfm, id_miembro) - 1) / steps
    ))::INTEGER] AS segmento_cliente,
    anchor AS fecha_actualizacion,
    strftime(anchor, '%G-W%V') AS semana_actualizacion
FROM scored
