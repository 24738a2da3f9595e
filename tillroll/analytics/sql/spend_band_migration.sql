WITH @sales,
banded AS (
    SELECT customer_id, date_trunc('quarter', invoice_date)::DATE AS q, sum(amount) AS spend,
           (1 + 5 * (rank() OVER (PARTITION BY q ORDER BY spend) - 1) // count(*) OVER (PARTITION BY q))::INT AS band
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id, q
),
moves AS (
    SELECT coalesce(b.q, a.q + INTERVAL 3 MONTH)::DATE AS quarter_start, coalesce(a.band, 0) AS from_band,
           coalesce(b.band, 0) AS to_band, coalesce(a.spend, 0) AS earlier, coalesce(b.spend, 0) AS later
    FROM banded a
    FULL JOIN banded b ON a.customer_id = b.customer_id AND a.q + INTERVAL 3 MONTH = b.q
)
SELECT quarter_start, from_band, to_band, count(*) AS customer_count, sum(earlier)::DOUBLE AS spend_before,
       sum(later)::DOUBLE AS spend_after
FROM moves
WHERE quarter_start > (SELECT min(q) FROM banded) AND quarter_start <= (SELECT max(q) FROM banded)
GROUP BY ALL
