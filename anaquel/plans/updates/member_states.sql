-- Every state that a member was given; the starting state has no time.
SELECT * REPLACE (
    coalesce(genero, 'SIN_DATO') AS genero,
    coalesce(rango_edad, 'SIN_DATO') AS rango_edad,
    coalesce(canal_pref, 'SIN_DATO') AS canal_pref
), operacion IS DISTINCT FROM 'D' AS present
FROM (SELECT * FROM crm_miembros UNION BY NAME SELECT * FROM crm_miembros_cambios)
