"""The star schema: six dimensions, the order-line facts, and the tables derived from them."""
