"""Predictive models and scores trained on the warehouse data."""
