-- The lookup once all points have arrived.
SELECT * FROM (${modal_centroids})
