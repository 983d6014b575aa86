"""Cleaning and analytics for the customer usage, contract and contact sheets."""
