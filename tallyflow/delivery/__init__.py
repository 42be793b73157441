"""Food delivery: orders, payments, courier positions, dispatch and delivery times."""
