"""Tests for lakelens."""
