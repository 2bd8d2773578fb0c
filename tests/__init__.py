"""Tests for the meterhouse library."""
