"""Column functions: date parsing and arithmetic, label codes, exact z-score tests."""
