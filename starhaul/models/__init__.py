"""Predictive models for orders, customers and demand.

Models are trained on data before a cutoff date and applied to the period that follows. Predictions are returned
alongside actual outcomes, so every run also serves as a backtest.
"""
