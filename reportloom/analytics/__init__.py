"""Business and monitoring logic over runs and typed records, as DataFrame transformations."""
