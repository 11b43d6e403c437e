"""Sales, product, customer and shipping reports, and the views behind the dashboard."""
