WITH @performance
SELECT load_date, country_match,
       md5(coalesce(country, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(top_product, '_dbt_utils_surrogate_key_null_')) AS row_id,
       * EXCLUDE (load_date, country_match)
FROM performance
