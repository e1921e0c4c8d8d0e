"""Column expressions of the library; see ``columns``."""
