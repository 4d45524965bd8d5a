"""Plant and fleet profitability."""
