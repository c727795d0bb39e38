"""Statistical significance tests for comparing placement plans or time periods."""
