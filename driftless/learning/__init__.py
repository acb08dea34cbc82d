"""Lightweight models of sync behaviour and row changes, trained on Spark."""
