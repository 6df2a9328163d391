"""Transform raw customers, products, orders and payments into the silver and gold tables."""
