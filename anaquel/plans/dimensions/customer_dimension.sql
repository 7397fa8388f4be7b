SELECT
    * REPLACE (if(genero = 'SIN_DATO', 'No informado', genero) AS genero),
    (DATE '2025-01-01' - fec_registro)::INTEGER AS antiguedad_dias
FROM silver_members
