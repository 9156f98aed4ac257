"""Models trained on the full fact table. Each is fitted from fixed-size aggregates and applied on the executors."""
