"""Column expressions shared by the operators: keys, time, money and windows."""
