"""Column expressions shared by the operators. None depends on ANSI mode or the session time zone."""
