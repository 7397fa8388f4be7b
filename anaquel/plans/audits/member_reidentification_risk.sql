WITH members AS (
    SELECT id_ciudad, count(*) OVER (PARTITION BY id_ciudad, genero, rango_edad) AS alike
    FROM silver_members
)
SELECT
    id_ciudad,
    count(*) AS members,
    min(alike) AS smallest_group,
    count(*) FILTER (alike = 1) AS unique_members,
    count(*) FILTER (alike < 5) AS exposed_members,
    count(*) FILTER (alike < 5) / count(*) AS exposed_share
FROM members
GROUP BY id_ciudad
