"""Data mining on orders: product co-occurrence analysis and customer account linkage."""
