"""Jobs that process order requests into placed orders."""
