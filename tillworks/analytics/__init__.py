"""Sales, product, customer and payment analytics built on the silver tables."""
