"""Jobs that span all stages: the full pipeline run and the dashboard."""
