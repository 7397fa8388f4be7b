WITH items AS (SELECT *, count(*) OVER (PARTITION BY art_id) AS holders FROM basket_items)
SELECT *,
    baskets_both / baskets_a AS confidence_a_to_b,
    baskets_both / baskets_b AS confidence_b_to_a,
    baskets_both * (SELECT max(basket) FROM items) / (baskets_a * baskets_b) AS lift
FROM (
    SELECT
        a.art_id AS art_a, b.art_id AS art_b, count(*) AS baskets_both,
        a.holders AS baskets_a, b.holders AS baskets_b
    FROM items a JOIN items b ON a.basket = b.basket AND a.art_id < b.art_id
    GROUP BY ALL
)
WHERE baskets_both >= 3
