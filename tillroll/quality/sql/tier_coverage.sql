WITH @sales,
@cleaned_tiers
SELECT s.country,
       CASE WHEN e.country IS NOT NULL THEN 'exact' WHEN c.country IS NOT NULL THEN 'cleaned' ELSE 'none' END
           AS match_kind,
       coalesce(e.country, c.country) AS listed_country, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DOUBLE AS revenue,
       sum(amount) / (SELECT sum(amount) FROM sales) AS revenue_share
FROM sales s
LEFT JOIN country_tiers e ON e.country = s.country
LEFT JOIN cleaned_tiers c ON c.cleaned = upper(regexp_replace(s.country, @outer_space, '', 'g'))
GROUP BY s.country, e.country, c.country
