-- Each unlocated prefix in use, placed among the located ones that share most leading characters.
WITH located AS (${prefix_locations}), missing AS (
    SELECT zip_prefix, count(*) FILTER (NOT sells) AS n_customers,
           count(*) FILTER (sells) AS n_sellers,
           repeat('0', 5 - length(zip_prefix)) || zip_prefix AS padded
    FROM (
        SELECT customer_zip_code_prefix AS zip_prefix, false AS sells FROM shop_customers
        UNION ALL
        SELECT seller_zip_code_prefix, true FROM sellers
    )
    WHERE zip_prefix IS NOT NULL AND zip_prefix NOT IN (SELECT zip_prefix FROM located)
    GROUP BY zip_prefix
), donors AS (
    SELECT m.zip_prefix, run, count(*) AS n_donors, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT *, unnest(generate_series(1, length(padded))) AS run FROM missing) m
    JOIN located l ON starts_with(l.zip_prefix, left(padded, run))
    GROUP BY m.zip_prefix, run
    QUALIFY run = max(run) OVER (PARTITION BY m.zip_prefix)
)
SELECT zip_prefix, n_customers, n_sellers, coalesce(run, 0)::INTEGER AS shared_length,
       coalesce(n_donors, 0) AS n_donors, lat, lng
FROM missing LEFT JOIN donors USING (zip_prefix)
