"""Typed support tracker entities (issues, pull requests, comments, cards and events) and their analytics."""
