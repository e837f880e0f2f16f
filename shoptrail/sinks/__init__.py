"""Writers for result tables, report databases, stream stores and key-value stores."""
