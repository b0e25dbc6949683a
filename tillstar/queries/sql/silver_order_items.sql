SELECT l.own_key AS item_id, @key(l.order_no) AS order_id, r.product_id, l.product AS product_title,
    @quantity(l.qty) AS quantity, @money(l.price) AS unit_price
FROM first_lines l JOIN resolve_product_by_title r ON r.match_key = @match_key(l.product)
