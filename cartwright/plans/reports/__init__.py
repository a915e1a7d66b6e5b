"""Reports on revenue, orders, deliveries and order events."""
