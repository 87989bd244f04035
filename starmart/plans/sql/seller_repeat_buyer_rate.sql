-- Buyers, repeat buyers and orders per seller.
WITH pairs AS (
    SELECT craftsman_id, customer_id, count(*) AS n FROM f_order GROUP BY 1, 2
)
SELECT craftsman_id,
       CAST(count(*) AS BIGINT) AS buyers,
       CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers,
       count_if(n >= 2) / count(*) AS repeat_rate,
       CAST(sum(n) AS BIGINT) AS orders
FROM pairs
GROUP BY craftsman_id
