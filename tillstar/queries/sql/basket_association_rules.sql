SELECT one AS antecedent_id, other AS consequent_id, shared AS basket_count, shared / baskets AS support,
    shared / one_baskets AS confidence, confidence * baskets / other_baskets AS lift
FROM basket_links JOIN (SELECT count(DISTINCT order_id) AS baskets FROM basket_products) ON true
WHERE shared >= 3
