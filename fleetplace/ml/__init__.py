"""Placement latency and strategy models: datasets, training, evaluation and scoring."""
