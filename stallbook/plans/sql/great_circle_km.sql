-- An expression: the distance between the located prefixes a and b.
CASE WHEN a.zip_prefix = b.zip_prefix THEN 0
     WHEN a.zip_prefix <> b.zip_prefix THEN 2 * 6371.0088 * asin(sqrt(least(1, greatest(0,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
     )))) END
