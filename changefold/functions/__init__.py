"""Column expressions over the change-event envelope."""
