WITH RECURSIVE found (basket, chosen) AS (
    SELECT basket, [art_id] FROM basket_items
    UNION ALL
    SELECT basket, list_append(chosen, art_id)
    FROM found JOIN basket_items USING (basket)
    WHERE art_id > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, art_id) >= 10
)
SELECT
    array_to_string(chosen, ',') AS product_set,
    len(chosen)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM found
WHERE len(chosen) >= 3
GROUP BY chosen
