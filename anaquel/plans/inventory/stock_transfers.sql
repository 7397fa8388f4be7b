WITH balances AS (
    SELECT art_id, id_tienda, id_pais, stock_disponible - stock_minimo_config AS balance
    FROM daily_readings JOIN (SELECT DISTINCT * FROM mstr_tiendas) USING (id_tienda)
    WHERE fec_snapshot = (SELECT max(fec_snapshot) FROM inv_stock_diario)
),
single_units AS (
    SELECT *, row_number() OVER (
        PARTITION BY art_id, id_pais, balance > 0 ORDER BY abs(balance) DESC, id_tienda
    ) AS unit_no
    FROM (SELECT *, unnest(range(abs(balance))) FROM balances)
)
SELECT art_id, giver.id_tienda AS from_store, taker.id_tienda AS to_store, id_pais, count(*) AS units
FROM single_units giver JOIN single_units taker USING (art_id, id_pais, unit_no)
WHERE giver.balance > 0 AND taker.balance < 0
GROUP BY ALL
