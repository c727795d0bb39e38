"""Placement plans: strategies for assigning services to regions, and metrics for evaluating them."""
