"""Predictive and statistical models, fitted from aggregates without collecting raw rows."""
