"""Multi-step jobs that write their results: exploration, dashboard and the end-to-end pipeline."""
