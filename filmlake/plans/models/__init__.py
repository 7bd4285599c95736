"""Predictive models for market analysis. Each model is trained on earlier years and applied to later years."""
