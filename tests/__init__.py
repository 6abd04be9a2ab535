"""Tests for the epitally package."""
