"""Account insights combining customer, support case and search data."""
