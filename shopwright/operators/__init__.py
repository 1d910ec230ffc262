"""Generic DataFrame operators that are independent of the shop schema."""
