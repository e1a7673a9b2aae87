"""Tests for the delivery analytics library."""
