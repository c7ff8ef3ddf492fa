"""The six standard reports, their variants without a row limit, and ad hoc SQL queries."""
