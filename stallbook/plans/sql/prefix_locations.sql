-- The prefixes whose centroid has both coordinates.
SELECT zip_prefix, lat, lng FROM (${zip_centroids}) WHERE isfinite(lat) AND isfinite(lng)
