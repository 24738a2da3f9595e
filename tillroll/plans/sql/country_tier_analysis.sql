WITH @performance,
@cleaned_tiers,
grades AS (
    SELECT 'exact' AS country_match, country, tier, world_region FROM country_tiers
    UNION ALL
    SELECT 'normalized', cleaned, tier, world_region FROM cleaned_tiers
)
SELECT load_date, country_match, country, top_product, total_revenue, tier, customer_count, world_region,
       avg_customer_spend
FROM performance
LEFT JOIN grades USING (country_match, country)
