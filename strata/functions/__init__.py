"""Column expressions shared by the operators: ids, formats, times, text keys."""
