cleaned_tiers AS (
    SELECT upper(regexp_replace(country, @outer_space, '', 'g')) AS cleaned, *
    FROM country_tiers
    QUALIFY row_number() OVER (PARTITION BY cleaned ORDER BY country) = 1
)
