"""Jobs that build the feature table and profile demand."""
