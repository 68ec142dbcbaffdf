"""Generic DataFrame operators, parameterized by table and column and independent of the order domain."""
