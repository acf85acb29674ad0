"""Column functions: keys, labels, time handling, text cleaning and flattening."""
