"""Tests for the yieldline library."""
