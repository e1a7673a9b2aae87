"""Jobs that train delivery-time models."""
