SELECT
    id_miembro, fec_registro, id_ciudad,
    if(genero = 'SIN_DATO', 'No informado', genero) AS genero,
    rango_edad, canal_pref, activo, fec_ultima_compra,
    sha256(m.genero) AS genero_hash,
    sha256(rango_edad) AS rango_edad_hash,
    (DATE '2025-01-01' - fec_registro)::INTEGER AS antiguedad_dias,
    id_cambio
FROM member_states m
QUALIFY present AND row_number() OVER (
    PARTITION BY id_miembro ORDER BY ts_cambio DESC NULLS LAST, id_cambio DESC
) = 1
