"""Reading inputs with declared schemas, and writing results."""
