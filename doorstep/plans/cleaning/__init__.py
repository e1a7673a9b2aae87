"""Jobs that read, audit and clean the order exports."""
