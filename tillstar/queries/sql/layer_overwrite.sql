SELECT * FROM null_token_normalize
