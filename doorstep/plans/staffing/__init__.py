"""Jobs that identify demand hotspots and estimate their courier staffing needs."""
