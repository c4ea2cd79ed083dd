"""Tests for the footfall library."""
