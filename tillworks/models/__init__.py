"""Predictive models for retail data. Each model trains only on history before a cutoff date."""
