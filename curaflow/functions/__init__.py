"""Column expressions shared by every job (pure ``Column -> Column`` helpers)."""
