"""Multi-step plans: ordered numbering, the load job and the dashboards."""
