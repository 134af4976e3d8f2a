"""Models trained on historical transactions, using only data available before a cutoff date."""
