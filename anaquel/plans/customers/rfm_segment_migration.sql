SELECT *, members / sum(members) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT
        coalesce(earlier.segmento_cliente, 'Inactivo') AS from_segment,
        coalesce(later.segmento_cliente, 'Inactivo') AS to_segment,
        count(*) AS members,
        coalesce(sum(earlier.monto), 0)::DECIMAL(28, 2) AS monto_before,
        coalesce(sum(later.monto), 0)::DECIMAL(28, 2) AS monto_after
    FROM (
        SELECT * FROM rfm_scores_by_anchor
        WHERE fecha_actualizacion = (SELECT max(fec_trans) - 90 FROM trans_ventas)
    ) earlier
    FULL JOIN rfm_scores later USING (id_miembro)
    GROUP BY ALL
)
