"""Jobs that price and assign couriers."""
