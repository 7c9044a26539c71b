"""Approximate statistics with stated error bounds."""
