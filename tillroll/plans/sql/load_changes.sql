WITH @accounts,
loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous
    FROM customer_loads
    GROUP BY load_date
    QUALIFY previous IS NOT NULL
),
later AS (SELECT a.* FROM accounts a JOIN loads USING (load_date)),
earlier AS (SELECT a.* REPLACE (l.load_date AS load_date) FROM accounts a JOIN loads l ON a.load_date = l.previous)
SELECT coalesce(n.load_date, o.load_date) AS load_date, coalesce(n.customer_id, o.customer_id) AS customer_id,
       coalesce(n.country, o.country) AS country,
       CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
            WHEN n.last_purchase > o.last_purchase THEN 'purchased' ELSE 'restated' END AS change_kind,
       o.monetary::DOUBLE AS old_monetary, n.monetary::DOUBLE AS new_monetary,
       o.frequency AS old_frequency, n.frequency AS new_frequency
FROM later n
FULL JOIN earlier o
    ON n.load_date = o.load_date AND n.customer_id = o.customer_id AND n.country IS NOT DISTINCT FROM o.country
WHERE n.customer_id IS DISTINCT FROM o.customer_id OR n.monetary IS DISTINCT FROM o.monetary
   OR n.frequency IS DISTINCT FROM o.frequency OR n.last_purchase IS DISTINCT FROM o.last_purchase
