SELECT * FROM dense_rank_in_region WHERE sales_rank <= 5
