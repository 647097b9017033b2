"""Generic DataFrame operators, independent of the order data model."""
