"""Reading tables, validating them against declared schemas, and parsing documents."""
