"""Column -> Column helpers: parsing, labelling, rounding and log field extraction."""
