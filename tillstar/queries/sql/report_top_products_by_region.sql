SELECT store_region, product_name, total_revenue::DOUBLE AS total_revenue FROM stream_top_products_by_region
