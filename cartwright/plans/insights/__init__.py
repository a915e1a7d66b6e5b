"""Pattern mining and ML models based on customers, baskets and order history."""
