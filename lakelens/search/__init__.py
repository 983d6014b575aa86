"""Search over a collection of chunks. Each operator processes a whole batch of requests in a single join."""
