"""Jobs that wire the operators to a folder of landing tables."""
