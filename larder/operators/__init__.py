"""Generic DataFrame operators: keys, priorities and columns are arguments."""
