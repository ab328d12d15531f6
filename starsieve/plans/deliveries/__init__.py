"""Jobs that parse user-delivered files into tables."""
