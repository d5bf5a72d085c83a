"""Reports over stored reviews and businesses."""
