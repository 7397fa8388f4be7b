WITH instants AS (
    SELECT *, {'p': present, 'c': id_ciudad, 'r': rango_edad, 'k': canal_pref, 'a': activo} AS state
    FROM member_states
    QUALIFY row_number() OVER (PARTITION BY id_miembro, ts_cambio ORDER BY id_cambio DESC) = 1
),
runs AS (
    SELECT *,
        lead(ts_cambio) OVER (PARTITION BY id_miembro ORDER BY ts_cambio NULLS FIRST) AS ends_at,
        row_number() OVER (PARTITION BY id_miembro ORDER BY ts_cambio NULLS FIRST) AS step,
        row_number() OVER (PARTITION BY id_miembro, state ORDER BY ts_cambio NULLS FIRST) AS repeat
    FROM instants
)
SELECT
    id_miembro,
    (row_number() OVER (PARTITION BY id_miembro ORDER BY min(step)))::INTEGER AS version_no,
    id_ciudad, rango_edad, canal_pref, activo,
    first(ts_cambio ORDER BY step) AS valid_from,
    last(ends_at ORDER BY step) AS valid_to,
    last(ends_at ORDER BY step) IS NULL AS is_current
FROM runs
WHERE present
GROUP BY id_miembro, id_ciudad, rango_edad, canal_pref, activo, step - repeat
