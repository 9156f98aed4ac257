"""Generic DataFrame operators that take column arguments and stay parallel under key skew."""
