WITH @sales,
@cleaned_tiers
SELECT CASE grouping(world_region, tier, cleaned) WHEN 0 THEN 'country' WHEN 1 THEN 'tier' WHEN 3 THEN 'region'
                                                  ELSE 'total' END AS grain,
       world_region, tier, cleaned AS country, sum(amount)::DOUBLE AS revenue, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, upper(regexp_replace(country, @outer_space, '', 'g')) AS cleaned FROM sales)
LEFT JOIN cleaned_tiers USING (cleaned)
GROUP BY ROLLUP (world_region, tier, cleaned)
HAVING count(*) > 0
