SELECT *,
    first(raw_label) OVER (PARTITION BY match_key ORDER BY row_count DESC, raw_label)
        AS standard_label
FROM (
    SELECT
        raw_label,
        count(*) AS row_count,
        trim(regexp_replace(lower(strip_accents(raw_label)), '[ \t\r\n]+', ' ', 'g'), ' ')
            AS match_key
    FROM (
        SELECT canal_venta AS raw_label FROM (SELECT DISTINCT * FROM trans_ventas)
        UNION ALL SELECT canal_visita FROM (SELECT DISTINCT * FROM mkt_visitas_canal)
        UNION ALL SELECT canal_devolucion FROM (SELECT DISTINCT * FROM post_devoluciones)
        UNION ALL SELECT canal_pref FROM (SELECT DISTINCT * FROM crm_miembros)
    )
    WHERE raw_label IS NOT NULL
    GROUP BY raw_label
)
