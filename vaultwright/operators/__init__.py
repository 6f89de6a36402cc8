"""Relational operators that tolerate data skew, where one key holds a large share of the rows."""
