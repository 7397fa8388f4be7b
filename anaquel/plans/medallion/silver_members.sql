SELECT *, sha256(genero) AS genero_hash, sha256(rango_edad) AS rango_edad_hash
FROM (
    SELECT * REPLACE (
        coalesce(genero, 'SIN_DATO') AS genero,
        coalesce(rango_edad, 'SIN_DATO') AS rango_edad,
        coalesce(canal_pref, 'SIN_DATO') AS canal_pref
    )
    FROM (SELECT DISTINCT * FROM crm_miembros)
)
