"""Jobs that merge incremental exports into the stored tables."""
