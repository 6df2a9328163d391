"""JSON formats, data quality checks and funnel analysis for logins, product views and checkouts."""
