"""Assistant conversations: token budgets, context pruning, histories and streamed replies."""
