"""Jobs that compose the operators, write tables and read them back."""
