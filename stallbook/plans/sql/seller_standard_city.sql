-- Each seller's city against the most frequent city of its prefix.
SELECT seller_id, seller_city, city AS standard_city,
       CASE WHEN seller_city IS NULL OR city IS NULL THEN 'unknown'
            WHEN seller_city = city THEN 'same'
            WHEN trim(lower(strip_accents(seller_city)), ' ')
                 = trim(lower(strip_accents(city)), ' ') THEN 'spelling'
            ELSE 'different' END AS verdict
FROM sellers LEFT JOIN (${modal_centroids}) ON zip_prefix = seller_zip_code_prefix
