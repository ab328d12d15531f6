"""Jobs that evaluate, compare and ensemble models using their logged scores."""
