"""Reports and analytics that run on either materialized or lazily evaluated layers."""
