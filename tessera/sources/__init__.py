"""Reading tables, raw exports and feeds; writing published results."""
