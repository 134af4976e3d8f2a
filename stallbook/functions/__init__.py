"""Column expressions shared by the operators, independent of ANSI mode and session time zone."""
