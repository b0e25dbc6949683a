SELECT * FROM pair_counts
ORDER BY times_purchased_together DESC, primary_product NULLS LAST, secondary_product NULLS LAST
LIMIT 10
